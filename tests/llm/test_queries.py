"""The ready-made corpus queries and the pipeline, on the sample tables and on odd rows."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tapline.llm import queries, sql
from tapline.sources.scratch import materialize
from tests import support
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def folder():
    return support.sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        collect_rows(
            queries.read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )


def write_table(data_dir, name, schema_ddl, rows):
    support.write_parquet(
        data_dir / f"{name}.parquet", StructType.fromDDL(schema_ddl), rows
    )


def test_top_neighbours_match_reference_sql(spark, folder):
    result_df = queries.exact_top_neighbours(spark, folder)
    support.assert_matches_sql(result_df, sql.EXACT_TOP_NEIGHBOURS, folder)


def test_fingerprints_are_unsigned_hex(spark, folder, texts):
    result_df = queries.simhash_near_duplicates(spark, folder).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        result_df, [(i, f"{reference_simhash(text):016x}") for i, text in texts.items()]
    )


def test_repeat_removal_digests_match_brute_force(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned in reference_remove_repeats(
            texts.items(), 100
        )
    ]
    assert_same_rows(queries.repeated_string_removal(spark, folder), expected)


def test_language_models_are_fit_on_training_fold_only(spark, folder, texts):
    scores = queries.language_model_scores(spark, folder).toPandas()
    train_scores = scores[~scores.held_out]
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 1 for i in scores.doc_id
    ]
    assert list(scores.n_tokens) == [
        len(texts[i].encode().split()) + 1 for i in scores.doc_id
    ]
    assert set(scores.train_tokens) == {
        train_scores.n_tokens.sum(),
        train_scores.n_known.sum(),
    }
    assert (
        train_scores.bits_per_byte.mean()
        < scores[scores.held_out].bits_per_byte.mean()
        < 4
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_have_high_balanced_accuracy_on_held_out_fold(spark, query, column):
    data_dir = support.sample_data_dir("sf0.1")
    held_out_df = query(spark, data_dir).where("held_out")
    labelled = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (labelled.predicted == labelled[column]).groupby(
        labelled[column]
    ).mean().mean() >= 0.93


def test_every_stage_transforms_edge_case_rows(spark, tmp_path):
    # "grumbak" is a made-up insult.
    texts = [
        generate_text(i, 60) + (" You grumbak." if i % 5 == 0 else "")
        for i in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[1],
        f"{generate_text(200, 300)}|{texts[2]}",
        generate_text(201, 20_000),
    ]
    rows = [
        (i, text, ["web", "books", None][i % 3], None) for i, text in enumerate(texts)
    ]
    rows += [rows[3], (None, "no id", "web", 5)]
    labels = [(i, int(i % 5 == 0)) for i in range(80)]
    write_table(tmp_path, "labels", "doc_id long, toxic int", labels)
    docs_df = make_documents_df(spark, rows, "source string, n_chars long")

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    non_toxic, deduplicated, stripped, mixed, packed = (
        collect_rows(df) for df in stage_dfs[1:]
    )

    def count_ids(records):
        return Counter(row[0] for row in records)

    assert count_ids(rows) - count_ids(non_toxic) == Counter(range(0, 100, 5))
    assert count_ids(non_toxic) - count_ids(deduplicated) == Counter(
        [3, 101, 102, 107, None]
    )
    expected = {row[0]: row[1] or "" for row in deduplicated} | {
        108: f"{generate_text(200, 300)}|"
    }
    assert {row[0]: row[1] for row in stripped} == expected
    assert all(row[3] == len(row[1]) for row in stripped)
    assert set(mixed) <= set(stripped) and max(count_ids(mixed).values()) == 3
    assert count_ids(chunk for chunk in packed if chunk[1] == 0) == count_ids(mixed)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_table(tmp_path, "documents", "doc_id long, text string, source string", [])
    write_table(tmp_path, "labels", "doc_id long, toxic int", [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
