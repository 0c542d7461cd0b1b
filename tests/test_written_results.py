"""Reports and corpora as they are written and read back, worked out by hand on a few made-up documents."""

import pytest

from nearcopy.plans import documents

LONG = "one two three four five six seven eight nine ten"


@pytest.fixture()
def tables(spark, scratch):
    texts = [LONG, LONG.upper() + "!", "other words stand here", "alone"]
    rows = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    return scratch


def test_report_is_a_text_folder_with_a_line_per_pair(spark, tables):
    documents.write_report(documents.similarity_report(spark, tables), f"{tables}/report")
    lines = sorted(r.value for r in spark.read.text(f"{tables}/report").collect())
    assert lines == [f'Similarity between "{a}" and "{b}": {100 if (a, b) == (0, 1) else 0}.00%'
                     for a in range(4) for b in range(a + 1, 4)]


def test_dropped_documents_are_written_with_the_one_kept(spark, tables):
    documents.write_dedup_corpus(spark, tables, f"{tables}/corpus")
    kept, dropped = (spark.read.parquet(f"{tables}/corpus/{part}").orderBy("doc_id").collect() for part in ("kept", "dropped"))
    assert [r.doc_id for r in kept] == [0, 2, 3]
    assert [(r.doc_id, r.cluster_id, r.text) for r in dropped] == [(1, 0, LONG.upper() + "!")]
