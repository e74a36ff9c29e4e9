"""The whole pipeline on texts made up for the test: what it keeps, and that ids give the texts back."""

from __future__ import annotations

import corpus_pipeline
from belay.llm.pieces import Vocabulary, decode_ids, piece_model
from tests.llm.test_text_models import made_up


def test_clean_documents_come_out_as_ids(spark, tmp_path):
    texts, labels = made_up()
    copies = [(1000 + i, t) for i, t in texts[:60]]
    docs = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts + copies]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "ids"]
    kept = {r["doc_id"]: r["ids"] for r in found.collect()}
    clean = {i for i, toxic, good in labels if good and not toxic}
    assert not kept.keys() & {1000 + i for i in range(60)}, "copies are left out"
    assert len(kept.keys() - clean) <= 0.02 * len(texts)
    assert len(kept.keys() & clean) >= 0.9 * len(clean)
    known, vocabulary = dict(texts), Vocabulary.read(piece_model())
    some = sorted(kept)[:20]
    rows = spark.createDataFrame([(i, kept[i]) for i in some], "doc_id bigint, ids array<int>")
    assert {r["doc_id"]: r["text"] for r in decode_ids(rows, vocabulary).collect()} == {i: known[i] for i in some}
