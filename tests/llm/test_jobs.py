"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthline.llm import corpus, jobs, jobs_sql
from hearthline.llm.vocabularies import load_sentencepiece
from tests.llm.corpus import make_edge_case_rows, generate_text, to_sorted_tuples
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_mapping,
    get_physical_plan,
    read_rows,
    stopping_at,
)

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK = pa.schema({"item_id": "int64", "text": "string"})


def _folder(path, docs, items=()):
    for name, schema, rows in [
        ("documents", DOCUMENTS, docs),
        ("benchmark", BENCHMARK, items),
    ]:
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{name}.parquet")
    return str(path)


def _run_reference_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    # The license notices and URLs are synthetic.
    texts = [
        "CC BY cc-by, the GNU General\nPublic LICENSE; mit\u00a0license MIT license",
        "- one...\n- one...\n\x0b\n• two… \r\n" * 9,
        "ÉTÉ " * 8 + "\x0b#<>",
        "a b c " * 7,
    ]
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "https://ORG/",
            "https://org",
            "a://b://org/",
        ),
        *(
            "http://WWW.Example.ORG/en/12?x#y",
            "http://notexample.org/es/",
            "http://x.com/DE/",
        ),
        *(
            "http://x.com?/de/",
            "http://x.com/fr/casino",
            "http://x.net/Casino/ads/a.ZIP",
        ),
        *(
            "http://x.net/a.org/",
            "http://x.net/?a=1&sessionid=2",
            "http://x.net/casinos#/ads/",
        ),
    ]
    path = tmp_path_factory.mktemp("odd")
    ids = pa.array([n // 2 or None for n in range(len(urls))] * 2, "int64")
    pq.write_table(pa.table({"page_id": ids, "url": urls * 2}), path / "pages.parquet")
    short_rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 50_000]
    return _folder(path, [*short_rows, *enumerate(texts)])


def test_contamination_matches_reference_sql(spark, sample_dir):
    expected = _run_reference_sql(jobs_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(jobs.url_verdicts, jobs_sql.URL_VERDICTS, id="urls"),
        pytest.param(
            jobs.license_notices, jobs_sql.EXACT_LICENSE_NOTICES, id="licenses"
        ),
        pytest.param(jobs.quality_verdicts, jobs_sql.QUALITY_VERDICTS, id="quality"),
    ],
)
def test_job_matches_reference_sql(spark, request, tables, job, statement):
    data_dir = request.getfixturevalue(tables)
    expected = _run_reference_sql(statement, data_dir)
    assert_same_rows(job(spark, data_dir).select(*expected.column_names), expected)


def test_item_ids_are_hashed_in_lexicographic_order(spark, tmp_path):
    data_dir = _folder(tmp_path, [(1, "x y z")], [(9, "x"), (10, "y")])
    digest = hashlib.sha256(b"10,9").hexdigest()
    assert to_sorted_tuples(jobs.benchmark_contamination(spark, data_dir)) == [
        (1, 3, 2, 2, digest, True)
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    held_out_df = jobs.document_languages(spark, sample_dir).where("held_out")
    predicted = collect_mapping(held_out_df, "doc_id", "lang_pred")
    assert set(predicted) == {n for n in labels if zlib.crc32(str(n).encode()) % 3 == 1}
    assert sum(labels[n] == lang for n, lang in predicted.items()) >= 0.97 * len(
        predicted
    )


def test_license_report_counts_exact_base_phrases_separately(spark, tmp_path):
    data_dir = _folder(
        tmp_path, [(1, "See MIT license, mit-license; Apache licence"), (2, None)]
    )
    assert to_sorted_tuples(jobs.license_notices(spark, data_dir).drop("matches")) == [
        (1, 7, 2, 1, 3, "mit", "apache,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.quality_verdicts, jobs.balanced_shards]
)
def test_sql_only_job_plans_have_no_python_operators(spark, tiny_dir, monkeypatch, job):
    captured_dfs, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    result_df = job(spark, tiny_dir)
    table = "pages" if job is jobs.url_verdicts else "documents"
    assert result_df.count() == len(read_rows(tiny_dir, table))
    for df in [*captured_dfs, result_df]:
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian", get_physical_plan(df)
        )


def test_ablation_counts_match_quality_verdicts(spark, tiny_dir):
    verdicts = collect_dicts(jobs.quality_verdicts(spark, tiny_dir))
    counts_df = (
        jobs.quality_ablations(spark, tiny_dir).select("policy", "n_kept").distinct()
    )
    assert collect_mapping(counts_df, "policy", "n_kept") == {
        "v1": sum(not row["base_failed"] for row in verdicts),
        "v2": sum(row["kept"] for row in verdicts),
    }


def test_pipeline_applies_all_stages_and_resumes_after_interruption(spark, tmp_path):
    passage = generate_text("passage", 56)
    item = generate_text("item", 16)
    clean_texts = {n: generate_text(n, 200, "aa" if n % 2 else "bb") for n in range(10)}
    clean_texts[10] = f"{generate_text(10, 200)} {passage}"
    docs = [
        (n, text, "aa" if n % 2 or n == 10 else "bb") for n, text in clean_texts.items()
    ]
    docs += [
        docs[0],
        (11, "12345 !!!", "aa"),
        (12, clean_texts[1] + " Kalomi.", None),
        (13, f"{generate_text(13, 200)} {passage}", "aa"),
        (14, f"{generate_text(14, 200)} {item}", "aa"),
        *make_edge_case_rows(),
    ]
    data_dir = _folder(tmp_path, docs, [(1, item)])
    output_dir = str(tmp_path / "out")
    with stopping_at(corpus_pipeline, "drop_contaminated"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(corpus_pipeline, "drop_near_duplicates")
        result = collect_dicts(corpus_pipeline.run(spark, data_dir, output_dir))

    prose_rows = {
        row for row in make_edge_case_rows() if row[1] and row[1].endswith(".")
    }
    texts = [
        (row["doc_id"], load_sentencepiece().decode(row["token_ids"])) for row in result
    ]
    assert to_sorted_tuples(texts) == to_sorted_tuples(
        [*clean_texts.items(), (13, generate_text(13, 200)), *prose_rows]
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert pq.read_table(f"{output_dir}/{name}").schema.equals(DOCUMENTS)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(tmp_path, [])).isEmpty()
