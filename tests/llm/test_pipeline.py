from collections import Counter

import corpus_pipeline
from planlake.llm.storage import read_table, stored


def test_stages(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    columns, ids = docs.columns, Counter(r.doc_id for r in docs.select("doc_id").collect())
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf01), name)
        found = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert found.keys() <= ids.keys()
        if name != "packing":
            assert docs.columns == columns
        if name.endswith("dedup") or name == "toxicity":
            assert set(found.values()) == {1} and len(found) > 0.8 * len(ids)
        ids = found


def test_rows_with_nulls_and_repeats(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 900
