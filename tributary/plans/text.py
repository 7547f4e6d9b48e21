"""Text jobs over the ``article_lines`` and ``stop_words`` line tables.

The ``*_SQL`` constants state each result in DuckDB SQL. DuckDB's regular
expressions have no look-behind, so the digit-boundary split is written as a
split at separator runs followed by digit / non-digit runs, with the extra
empty token Java yields where a separator run is followed by a digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import text as ops
from tributary.session import scratch_path
from tributary.sources.text import read_line_table, read_lines_back, write_lines


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article line table."""
    return read_line_table(spark, tables_dir, "article_lines")


def stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the stop-word file, split at single delimiters."""
    return ops.tokenize(read_line_table(spark, tables_dir, "stop_words"), "delimiters")


def text_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its file and line number, exactly as stored."""
    return articles(spark, tables_dir).select("path", "line_no", "line")


def split_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's tokens split at runs of whitespace, with their positions."""
    return ops.tokenize(articles(spark, tables_dir), "whitespace")


def split_digit_boundary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's tokens split at separator runs and digit / non-digit boundaries."""
    return ops.tokenize(articles(spark, tables_dir), "digit_boundary")


def split_delimiters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's tokens split at each single whitespace, comma or semicolon; empty tokens kept."""
    return ops.tokenize(articles(spark, tables_dir), "delimiters")


def token_match_job(spark: SparkSession, tables_dir: str, word: str = "master") -> DataFrame:
    """Whitespace tokens exactly equal to ``word`` (case and punctuation count), with positions."""
    return ops.token_match(articles(spark, tables_dir), word)


def numeric_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that are numbers after splitting at separators and digit boundaries."""
    return ops.numeric_tokens(articles(spark, tables_dir))


def word_occurrences_job(spark: SparkSession, tables_dir: str, word: str = "master") -> DataFrame:
    """One row: ``word`` and how often it occurs as a whole whitespace token."""
    return ops.word_occurrences(articles(spark, tables_dir), word)


def distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tokens of the stop-word file, the empty token included."""
    return ops.distinct_words(read_line_table(spark, tables_dir, "stop_words"))


def remove_stopwords_job(spark: SparkSession, tables_dir: str, drop_empty: bool = False) -> DataFrame:
    """Article tokens not in the stop list, repeats and positions kept."""
    tokens = ops.tokenize(articles(spark, tables_dir), "delimiters")
    return ops.remove_stopwords(tokens, stop_list(spark, tables_dir), drop_empty)


def token_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct non-empty whitespace token."""
    return ops.token_histogram(articles(spark, tables_dir))


def file_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, non-empty whitespace tokens and distinct tokens."""
    return ops.file_token_counts(articles(spark, tables_dir))


def approx_distinct_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty whitespace tokens (HyperLogLog++)."""
    return ops.approx_distinct_tokens(articles(spark, tables_dir))


def approx_frequent_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent whitespace tokens with bounded-memory count estimates."""
    return ops.approx_frequent_tokens(articles(spark, tables_dir))


def article_keywords_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most telling words of every article, for tagging and searching the collection."""
    return ops.article_keywords(articles(spark, tables_dir), stop_list(spark, tables_dir), k)


def text_sink_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every non-empty whitespace token as a line of one text file."""
    out = out_dir or scratch_path(spark, "tokens-text")
    tokens = ops.tokenize(articles(spark, tables_dir), "whitespace").where("token != ''")
    write_lines(tokens, "token", out, single_file=True)
    return read_lines_back(spark, out, "line")


def word_count_job(spark: SparkSession, tables_dir: str, word: str = "master",
                   out_dir: str | None = None) -> DataFrame:
    """Count whole-token occurrences of a word and print the count."""
    out = out_dir or scratch_path(spark, "word-count")
    ops.word_occurrences(articles(spark, tables_dir), word).write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    print(f"{word}: {result.first()['occurrences']}")
    return result.select("occurrences")


def numeric_values_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """List every numeric token; the listing goes to a text log folder."""
    out = out_dir or scratch_path(spark, "numeric-values")
    write_lines(ops.numeric_tokens(articles(spark, tables_dir)), "token", out)
    return read_lines_back(spark, out, "token")


def stopword_removal_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove stop-list words from the articles and write the rest, one per line."""
    out = out_dir or scratch_path(spark, "stopword-removal")
    write_lines(remove_stopwords_job(spark, tables_dir), "token", out)
    return read_lines_back(spark, out, "token")


# Token arrays in DuckDB. WS and SEP are the separator classes of Java's \s
# and of \s plus comma and semicolon.
_WS = r"[ \t\n\v\f\r]"
_SEP = r"[ \t\n\v\f\r,;]"


def _split_sql(cls: str, runs: bool) -> str:
    stripped = f"regexp_replace(line, '{cls}+$', '')"
    sep = cls + "+" if runs else cls
    return (f"CASE WHEN line = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split_regex({stripped}, '{sep}') END")


WHITESPACE_TOKENS_SQL = _split_sql(_WS, runs=True)
DELIMITER_TOKENS_SQL = _split_sql(_SEP, runs=False)
DIGIT_BOUNDARY_TOKENS_SQL = (
    f"CASE WHEN line = '' THEN [''] ELSE flatten(list_transform({_split_sql(_SEP, runs=True)}, "
    "lambda x, i: CASE WHEN x = '' THEN [''] "
    "WHEN i > 1 AND regexp_matches(x, '^[0-9]') THEN list_concat([''], regexp_extract_all(x, '[0-9]+|[^0-9]+')) "
    "ELSE regexp_extract_all(x, '[0-9]+|[^0-9]+') END)) END")


def _tokens_sql(tokens: str, table: str = "article_lines") -> str:
    return f"""
WITH t AS (SELECT path, line_no, {tokens} AS toks FROM {table}),
u AS (SELECT path, line_no, toks, unnest(generate_series(1, len(toks))) AS p FROM t)
SELECT path, line_no, CAST(p - 1 AS BIGINT) AS pos, toks[p] AS token FROM u
"""


TEXT_SCAN_SQL = "SELECT path, line_no, line FROM article_lines"
SPLIT_WHITESPACE_SQL = _tokens_sql(WHITESPACE_TOKENS_SQL)
SPLIT_DELIMITERS_SQL = _tokens_sql(DELIMITER_TOKENS_SQL)
SPLIT_DIGIT_BOUNDARY_SQL = _tokens_sql(DIGIT_BOUNDARY_TOKENS_SQL)
TOKEN_MATCH_SQL = f"SELECT * FROM ({SPLIT_WHITESPACE_SQL}) WHERE token = 'master'"
NUMERIC_TOKENS_SQL = (f"SELECT * FROM ({SPLIT_DIGIT_BOUNDARY_SQL}) "
                      "WHERE regexp_full_match(token, '[0-9]+|[+-]?(NaN|Infinity)')")
NUMERIC_VALUES_SQL = f"SELECT token FROM ({NUMERIC_TOKENS_SQL})"
WORD_OCCURRENCES_SQL = f"SELECT 'master' AS word, count(*) AS occurrences FROM ({TOKEN_MATCH_SQL})"
WORD_COUNT_SQL = f"SELECT count(*) AS occurrences FROM ({TOKEN_MATCH_SQL})"
DISTINCT_WORDS_SQL = f"SELECT DISTINCT token FROM ({_tokens_sql(DELIMITER_TOKENS_SQL, 'stop_words')})"
REMOVE_STOPWORDS_SQL = (f"SELECT * FROM ({SPLIT_DELIMITERS_SQL}) a "
                        f"WHERE token NOT IN ({DISTINCT_WORDS_SQL})")
STOPWORD_REMOVAL_SQL = f"SELECT token FROM ({REMOVE_STOPWORDS_SQL})"
TOKEN_HISTOGRAM_SQL = (f"SELECT token, count(*) AS occurrences FROM ({SPLIT_WHITESPACE_SQL}) "
                       "WHERE token <> '' GROUP BY token")
TEXT_SINK_SQL = f"SELECT token AS line FROM ({SPLIT_WHITESPACE_SQL}) WHERE token <> ''"
FILE_TOKEN_COUNTS_SQL = f"""
WITH lines AS (SELECT path, count(*) AS line_count FROM article_lines GROUP BY path),
toks AS (SELECT path, count(*) AS token_count, count(DISTINCT token) AS distinct_tokens
         FROM ({SPLIT_WHITESPACE_SQL}) WHERE token <> '' GROUP BY path)
SELECT l.path, l.line_count, coalesce(t.token_count, 0) AS token_count,
       coalesce(t.distinct_tokens, 0) AS distinct_tokens
FROM lines l LEFT JOIN toks t ON l.path = t.path
"""
ARTICLE_KEYWORDS_SQL = f"""
WITH words AS (SELECT path, token AS word, count(*) AS occurrences FROM ({REMOVE_STOPWORDS_SQL})
               WHERE token <> '' GROUP BY path, token),
holders AS (SELECT word, count(*) AS holders FROM words GROUP BY word),
scored AS (SELECT path, word, occurrences,
                  round(occurrences * ln((SELECT count(DISTINCT path) FROM article_lines) / holders), 6) AS score
           FROM words JOIN holders USING (word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM scored)
SELECT path, rank, word, occurrences, score FROM ranked WHERE rank <= 5
"""


#: Searched for unless other phrases are given.
PHRASES = ["master", "the master", "master of the", "of the and"]


def article_phrase_search_job(spark: SparkSession, tables_dir: str, phrases: list[str] = PHRASES) -> DataFrame:
    """Index the articles' words, then find every place of the phrases from the index alone."""
    path = scratch_path(spark, "word-index")
    ops.write_word_index(articles(spark, tables_dir), path)
    return ops.find_phrases(spark.read.parquet(path), phrases)


ARTICLE_PHRASE_SEARCH_SQL = """
    WITH words AS (
        SELECT path, line_no, unnest(w) AS word, unnest(range(len(w))) AS pos
        FROM (SELECT path, line_no, list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r,;]+'), lambda x: x <> '') AS w
              FROM article_lines)),
    ahead AS (
        SELECT path, line_no, pos, list(word) OVER (
            PARTITION BY path ORDER BY line_no, pos ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS next FROM words),
    phrases AS (
        SELECT unnest(['master', 'the master', 'master of the', 'of the and']) AS phrase)
    SELECT phrase, path, line_no, pos FROM ahead
    JOIN phrases ON next[1:len(string_split(phrase, ' '))] = string_split(phrase, ' ')
"""


def word_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the articles' words once, then find the rarer spellings close to each frequent word."""
    path = scratch_path(spark, "word-counts")
    ops.word_counts(articles(spark, tables_dir)).write.parquet(path)
    return ops.word_variants(spark.read.parquet(path))
