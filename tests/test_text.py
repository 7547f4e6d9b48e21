"""Tokenizers and text jobs: Java split rules, and SQL cross-checks on the tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_bag, duckdb_rows, plan_text
from tributary.functions.text import split_line
from tributary.plans import text as jobs


def _split(spark, line, mode):
    return spark.createDataFrame([(line,)], "line string").select(split_line("line", mode).alias("t")).first().t


def _java_split(line, pattern):
    """Java's String.split(regex) with limit 0, for checking (Python re)."""
    if line == "":
        return [""]
    parts, index = [], 0
    for m in re.finditer(pattern, line):
        if m.end() == 0:
            continue
        if index == 0 and m.start() == 0 and m.start() == m.end():
            continue
        parts.append(line[index:m.start()])
        index = m.end()
    parts.append(line[index:])
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("line,expected", [
    ("a, b,", ["a", "", "b"]), ("", [""]), (",;", []), (" a", ["", "a"]),
    ("a\x0bb", ["a", "b"]), ("a b", ["a b"]),
])
def test_delimiter_split(spark, line, expected):
    assert _split(spark, line, "delimiters") == expected


@pytest.mark.parametrize("line", [
    "a 1", ",1", "-3.14 1e5 007 0x1F", "1500s, and 1960s.", "  lead", "trail \t ", "",
    " \t ", "x1y22z", "٣4", "1 1", ";;a;;1;;", "NaN -Infinity nan inf Infinity.",
])
def test_digit_boundary_split_matches_java(spark, line):
    pattern = r"[ \t\n\x0b\f\r,;]+|(?<=\D)(?=\d)|(?<=\d)(?=\D)"
    expected = _java_split(line, pattern.replace(r"\d", "[0-9]").replace(r"\D", "[^0-9]"))
    assert _split(spark, line, "digit_boundary") == expected


def test_whitespace_split(spark):
    assert _split(spark, " a  b\t", "whitespace") == ["", "a", "b"]
    assert _split(spark, "   ", "whitespace") == []


def test_stop_words_without_broadcast(spark, small_dir):
    expected = sorted(jobs.remove_stopwords_job(spark, small_dir, drop_empty=True).collect())
    assert expected == sorted(r for r in jobs.remove_stopwords_job(spark, small_dir).collect() if r.token)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(jobs.remove_stopwords_job(spark, small_dir, drop_empty=True).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stop_list_is_broadcast(spark, small_dir):
    plan = plan_text(jobs.remove_stopwords_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


@pytest.mark.parametrize("job,sql", [
    (jobs.text_scan_job, jobs.TEXT_SCAN_SQL),
    (jobs.split_whitespace_job, jobs.SPLIT_WHITESPACE_SQL),
    (jobs.split_delimiters_job, jobs.SPLIT_DELIMITERS_SQL),
    (jobs.split_digit_boundary_job, jobs.SPLIT_DIGIT_BOUNDARY_SQL),
    (jobs.token_match_job, jobs.TOKEN_MATCH_SQL),
    (jobs.numeric_tokens_job, jobs.NUMERIC_TOKENS_SQL),
    (jobs.word_occurrences_job, jobs.WORD_OCCURRENCES_SQL),
    (jobs.distinct_words_job, jobs.DISTINCT_WORDS_SQL),
    (jobs.remove_stopwords_job, jobs.REMOVE_STOPWORDS_SQL),
    (jobs.token_histogram_job, jobs.TOKEN_HISTOGRAM_SQL),
    (jobs.file_token_counts_job, jobs.FILE_TOKEN_COUNTS_SQL),
    (jobs.article_keywords_job, jobs.ARTICLE_KEYWORDS_SQL),
    (jobs.text_sink_job, jobs.TEXT_SINK_SQL),
    (jobs.word_count_job, jobs.WORD_COUNT_SQL),
    (jobs.numeric_values_job, jobs.NUMERIC_VALUES_SQL),
    (jobs.stopword_removal_job, jobs.STOPWORD_REMOVAL_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_same_bag(job(spark, tables), tables, sql)


def test_text_sink_writes_one_file(spark, small_dir, scratch):
    out = os.path.join(scratch, "tokens")
    jobs.text_sink_job(spark, small_dir, out)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_frequent_and_distinct_tokens(spark, medium_dir):
    _, rows = duckdb_rows(medium_dir, jobs.TOKEN_HISTOGRAM_SQL)
    exact = dict(rows)
    n = sum(exact.values())
    est = {r.token: r.est_count for r in jobs.approx_frequent_tokens_job(spark, medium_dir).collect()}
    for t, c in exact.items():
        if c >= 0.001 * n:
            assert t in est
        if c < 0.0005 * n:
            assert t not in est
    assert all(abs(e - exact[t]) <= 0.0005 * n for t, e in est.items())
    d = jobs.approx_distinct_tokens_job(spark, medium_dir).first().est_distinct
    assert abs(d - len(exact)) <= 0.05 * len(exact)


def test_text_files_round_trip(spark, scratch):
    from tributary.sources.text import read_lines_back, read_text_files, write_lines
    # Made-up lines: blank, leading spaces, tabs and non-ASCII text.
    lines = ["\ufeffmarked", "first line", "", "  leading", "tab\tinside", "ünïcode ½"]
    folder = os.path.join(scratch, "in")
    write_lines(spark.createDataFrame([(t,) for t in lines], "line string"), "line", folder, single_file=True)
    got = read_text_files(spark, folder)
    assert sorted(r.line for r in got.collect()) == sorted(lines)
    assert {r.path.rsplit("/", 1)[-1].startswith("part-") for r in got.collect()} == {True}
    assert sorted(r.line for r in read_lines_back(spark, folder, "line").collect()) == sorted(lines)


def test_one_file_is_written_by_many_tasks(spark, scratch):
    from tributary.sources.text import read_lines_back, write_lines
    # Made-up lines; texts at the start of several tasks' rows look like a byte-order mark, and some tasks have no rows.
    lines = spark.range(0, 4000, 1, 8).where("id >= 500 AND NOT id BETWEEN 1500 AND 1999").selectExpr(
        "concat(if(id % 500 = 0, '\ufeff', ''), 'ü', id) AS line")
    folder = os.path.join(scratch, "one file")
    write_lines(spark.range(3).selectExpr("'old' AS line"), "line", folder)
    spark.sparkContext.setJobGroup(folder, "write one file")
    try:
        write_lines(lines, "line", folder, single_file=True)
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(folder) for s in tracker.getJobInfo(job).stageIds]
        assert min(tracker.getStageInfo(s).numTasks for s in stages) == 7  # a task without rows leaves no file to copy
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len([f for f in os.listdir(folder) if not f.startswith((".", "_SUCCESS"))]) == 1
    assert [r.line for r in read_lines_back(spark, folder, "line").collect()] == [r.line for r in lines.collect()]
    write_lines(lines.where("line = ''"), "line", folder, single_file=True)
    assert read_lines_back(spark, folder, "line").count() == 0


@pytest.mark.parametrize("mode", ["whitespace", "digit_boundary", "delimiters"])
def test_long_runs_of_blanks_cost_no_more_than_text(spark, mode):
    line = "a" + " " * 1_000_000 + "b" + " " * 1000
    tokens = spark.createDataFrame([(line,)], "line string").select(F.explode(split_line("line", mode)).alias("t"))
    assert [r.t for r in tokens.where("t <> ''").collect()] == ["a", "b"]


def _one_edit_away(word, letters):
    """Every other text that one edit makes of a word."""
    made = {word[:i] + new + word[i + gone:] for i in range(len(word) + 1) for gone in (0, 1) for new in ["", *letters]}
    made |= {word[:i] + word[i + 1] + word[i] + word[i + 2:] for i in range(len(word) - 1)}
    return made - {word, ""}
