"""The pipeline from documents to packed sequences, on small and odd tables."""

import random
import tempfile

import pytest

import corpus_pipeline

# Extra columns are named like those that the stages work with.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, n_dropped int, lang_pred string"


def table(spark, rows):
    rows = [(i, text, lang, "s", len(text or ""), "r", 7, "x") for i, text, lang in rows]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, lines=12):
    rnd = random.Random(seed)
    words = ["tok", "kot", "okto", "melo", "lem", "elmo", "rin", "nira", "suva", "vasu"]
    return "\n".join(" ".join(rnd.choices(words, k=9)) for _ in range(lines))


def test_documents_without_text_of_their_own_end_with_the_lines(spark):
    first, other = prose(1), prose(2)
    docs = table(spark, [(1, first, "aa"), (2, first, "aa"), (3, f"{other}\n{first}", "aa"), (4, f" \n{first}\n", "aa"),
                         (5, "", None), (6, None, None), (7, "short", "aa"), (8, "short", "aa")])
    kept = corpus_pipeline.fresh_lines(spark, docs, "")
    assert kept.columns == docs.columns
    # The empty and the short ones lose no line, so they stay.
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: first, 3: other, 5: "", 6: "", 7: "short", 8: "short",
    }


def test_all_stages_keep_clean_documents(spark):
    clean = [(i, prose(i), "aa") for i in range(10, 40)]
    near = prose(10).replace("\n", " \n", 3) + " tok"
    odd = [(50, prose(10), "aa"), (51, near, None), (52, None, "aa"), (53, "", None), (54, "12 ;", "aa"), (None, prose(99), None)]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    table(spark, clean + odd + clean[:1]).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {i for i, _, _ in clean} <= {r.doc_id for r in packed}
    assert not {50, 52, 53, 54} & {r.doc_id for r in packed}
    # No document comes down to the mark that ends it.
    assert min(r.doc_tokens for r in packed) > 1


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, stage):
    docs = table(spark, [])
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert result.collect() == []
    if stage != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == docs.columns
