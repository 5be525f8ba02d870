"""Shared DuckDB SQL fragments for the reference queries that the plans are tested against."""

CLASS_NAMES = "['Thyroid Cancer', 'Colon Cancer', 'Lung Cancer']"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
ARGMAX_LABEL = "CAST(list_position([p_thyroid, p_colon, p_lung], greatest(p_thyroid, p_colon, p_lung)) - 1 AS INT)"
# Check the range inside a list: DuckDB evaluates a plain BETWEEN from Parquet statistics, which exclude NaN.
HAS_VALID_PROBABILITIES = (
    "len(list_filter([p_thyroid, p_colon, p_lung], lambda p: p BETWEEN 0 AND 1)) = 3"
)
CONFIDENCES = """
    CAST(round_even(p_thyroid, 4) AS DECIMAL(6,4)) AS confidence_thyroid,
    CAST(round_even(p_colon, 4) AS DECIMAL(6,4)) AS confidence_colon,
    CAST(round_even(p_lung, 4) AS DECIMAL(6,4)) AS confidence_lung"""

LATEST_RUN = (
    "(SELECT run_id FROM predictions ORDER BY predicted_at DESC, run_id DESC LIMIT 1)"
)

GROUND_TRUTH = """(
    SELECT c.id AS processed_record_id, c.raw_record_id, r.* EXCLUDE (id)
    FROM processed_records c JOIN raw_records r ON r.id = c.raw_record_id)"""

LABELED_PREDICTIONS = (
    f"(SELECT * FROM predictions JOIN {GROUND_TRUTH} USING (processed_record_id))"
)

DEDUPLICATED_OUTPUTS = """(
    SELECT * FROM model_outputs
    QUALIFY row_number() OVER (PARTITION BY run_id, processed_record_id ORDER BY output_id DESC) = 1)"""

DEDUPLICATED_PREDICTIONS = """(
    SELECT * FROM predictions
    QUALIFY row_number() OVER (PARTITION BY run_id, processed_record_id ORDER BY id DESC) = 1)"""

PARSED_ROWS = f"""(
    SELECT *, CASE WHEN trunc(number) IN (0, 1, 2) THEN CAST(trunc(number) AS INT) END AS label_raw
    FROM (
        SELECT *, CASE WHEN regexp_full_match(condition_label, '{NUMBER_PATTERN}')
                       THEN coalesce(TRY_CAST(trim(condition_label) AS DOUBLE), 'inf'::DOUBLE) END AS number
        FROM source_rows
        WHERE medical_abstract NOT IN (SELECT phrase FROM lexicon WHERE list_name = 'null_marker')
          AND condition_label NOT IN (SELECT phrase FROM lexicon WHERE list_name = 'null_marker')))"""

REJECTED_FILES = f"(SELECT source_file FROM {PARSED_ROWS} WHERE label_raw IS NULL)"

ACCEPTED_ROWS = f"""(
    SELECT row_number() OVER (ORDER BY row_id) AS id, row_id, source_file, arrived_at, label_raw,
           regexp_replace(medical_abstract, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS original_text,
           {CLASS_NAMES}[label_raw + 1] AS label_name
    FROM {PARSED_ROWS} WHERE source_file NOT IN {REJECTED_FILES})"""


def tokenize_sql(table: str, text_column: str = "original_text") -> str:
    """Build a subquery that adds ``tokens``, ``clean_text`` and ``token_count``."""
    # DuckDB lowercases the dotted capital I to a plain i; Unicode keeps the combining dot, which ends the token.
    lowercase_expr = f"lower(replace(coalesce({text_column}, ''), chr(304), 'i '))"
    return f"""(
    SELECT t.*, list_filter(regexp_extract_all({lowercase_expr}, '[a-z]+'), lambda w: NOT list_contains(stop, w)) AS tokens,
           coalesce(array_to_string(tokens, ' '), '') AS clean_text, CAST(len(tokens) AS INT) AS token_count
    FROM (SELECT *, (SELECT list(phrase) FROM lexicon WHERE list_name = 'stop_word') AS stop FROM {table}) t)"""


def score_sql(table: str, key_column: str, text_column: str = "original_text") -> str:
    """Build a subquery that adds the stored linear model's probabilities and ``predicted_label``."""
    return f"""(
    WITH texts AS (SELECT * FROM {tokenize_sql(table, text_column)}),
    seen AS (SELECT {key_column}, unnest(tokens[greatest(token_count - 499, 1):]) AS word FROM texts),
    sums AS (
        SELECT {key_column}, sum(weight_thyroid) AS s0, sum(weight_colon) AS s1, sum(weight_lung) AS s2
        FROM seen JOIN model_terms USING (word) GROUP BY {key_column}),
    powers AS (
        SELECT texts.*, coalesce(exp(s0 - greatest(s0, s1, s2)), 1) AS e0,
               coalesce(exp(s1 - greatest(s0, s1, s2)), 1) AS e1, coalesce(exp(s2 - greatest(s0, s1, s2)), 1) AS e2
        FROM texts LEFT JOIN sums USING ({key_column}))
    SELECT *, e0 / (e0 + e1 + e2) AS p_thyroid, e1 / (e0 + e1 + e2) AS p_colon, e2 / (e0 + e1 + e2) AS p_lung,
           {ARGMAX_LABEL} AS predicted_label
    FROM powers)"""


def divide_half_even_sql(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    """Build an expression that divides two counts with half-even rounding, or is null if the denominator is 0."""
    scaled_expr = f"round_even({10**scale} * {numerator} / nullif({denominator}, 0), 0)"
    return f"CAST({scaled_expr} / {10**scale} AS DECIMAL({precision},{scale}))"


TOKENIZED_RECORDS = tokenize_sql("raw_records")

WORDS = f"""(
    SELECT id, label_raw, source_file, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place, token_count
    FROM {TOKENIZED_RECORDS})"""

ANSWERS = score_sql(
    f"(SELECT DISTINCT * FROM text_requests WHERE NOT regexp_full_match(user_text, '{WHITESPACE_PATTERN}*'))",
    "request_id",
    "user_text",
)
