"""DuckDB SQL fragments shared across queries."""

_WHITESPACE_CHARS = r"\p{Z}\t-\r\x{85}"
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def stripped(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def lowered(expr: str) -> str:
    """Lowercase ``expr``, adding the Unicode rules DuckDB lacks: final sigma and dotted capital I."""
    sigma_expr = rf"regexp_replace({expr}, '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return f"lower(replace({sigma_expr}, 'İ', 'i' || chr(775)))"


def is_blank(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[{_WHITESPACE_CHARS}]*'), true)"


def is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, '{_NUMBER_PATTERN}')"


def number(expr: str) -> str:
    return f"CASE WHEN {is_number(expr)} THEN try_cast(trim({expr}) AS DECIMAL(38, 20)) END"


def truncated_int(expr: str) -> str:
    return f"try_cast(trunc({number(expr)}) AS INT)"


def leading_date(expr: str) -> str:
    date_expr = rf"regexp_extract({expr}, '^[{_WHITESPACE_CHARS}]*(\d{{4}}-\d\d?-\d\d?)([{_WHITESPACE_CHARS}]|$)', 1)"
    return f"try_cast({date_expr} AS DATE)"


def percentage(numerator: str, denominator: str) -> str:
    return f"round_even(10000 * {numerator} / nullif({denominator}, 0), 0) / 100"


def top(
    relation: str, partition_by: str, order_by: str, limit: int, rank_col: str
) -> str:
    """Build a subquery for the top ``limit`` rows per partition, numbered in ``rank_col``."""
    window = (
        f"PARTITION BY {partition_by} ORDER BY {order_by}"
        if partition_by
        else f"ORDER BY {order_by}"
    )
    return f"""(SELECT *, (row_number() OVER ({window}))::INT AS {rank_col}
                FROM {relation} QUALIFY {rank_col} <= {limit})"""


def text_ctes(table: str, text_col: str, lexicon_table: str = "lexicon") -> str:
    """Build the text-processing CTEs for a table with a unique ``review_id``.

    ``runs``, ``tokens``, ``words`` and ``terms`` have one row per occurrence; ``cleaned`` and
    ``scored`` have one per review; ``vocabulary`` has one per fitted term.
    """
    return rf"""
    runs AS (
        SELECT review_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT review_id, regexp_extract_all({lowered(text_col)}, '[\p{{L}}\p{{N}}]+') AS found
              FROM {table})),
    tokens AS (
        SELECT * FROM runs LEFT JOIN {lexicon_table} USING (word)
        WHERE NOT regexp_matches(word, '\p{{N}}')),
    words AS (
        SELECT review_id, place, coalesce(lemma, word) AS word
        FROM tokens WHERE is_stop IS NOT TRUE),
    cleaned AS (
        SELECT t.*, coalesce(w.joined, '') AS clean_review, coalesce(w.listed, []) AS words
        FROM {table} t LEFT JOIN (
            SELECT review_id, string_agg(word, ' ' ORDER BY place) AS joined,
                   list(word ORDER BY place) AS listed
            FROM words GROUP BY ALL) w USING (review_id)),
    terms AS (
        SELECT * FROM (
            SELECT review_id, place, unnest([1, 2, 3]) AS term_length,
                   unnest([a, a || ' ' || b, a || ' ' || b || ' ' || c]) AS term
            FROM (SELECT review_id, place, word AS a,
                         lead(word) OVER w AS b, lead(word, 2) OVER w AS c
                  FROM words WHERE length(word) > 1
                  WINDOW w AS (PARTITION BY review_id ORDER BY place)))
        WHERE term IS NOT NULL),
    vocabulary AS (
        SELECT *,
               ln((1 + (SELECT count(DISTINCT review_id) FROM words)) / (1 + doc_freq)) + 1 AS idf
        FROM (SELECT term, term_length, count(DISTINCT review_id) AS doc_freq
              FROM terms GROUP BY ALL HAVING doc_freq >= 5)),
    scored AS (
        SELECT *, (p + 1) / (p + n + 2) AS new_score,
               CASE sign(p - n) WHEN 1 THEN 'POSITIVE' WHEN -1 THEN 'NEGATIVE'
                                WHEN 0 THEN 'UNCERTAIN' END AS new_label
        FROM (SELECT t.*, CASE WHEN NOT {is_blank(text_col)} THEN coalesce(v.p, 0) END AS p,
                     coalesce(v.n, 0) AS n
              FROM {table} t LEFT JOIN (
                  SELECT review_id, count(*) FILTER (polarity > 0) AS p,
                         count(*) FILTER (polarity < 0) AS n
                  FROM tokens GROUP BY review_id) v USING (review_id)))"""


def theme_ctes(
    rules_table: str = "theme_rules",
    join_condition: str = "contains(clean_review, keyword)",
) -> str:
    """Build CTEs for ``keywords``, their ``hits`` in ``cleaned``, and ``tagged`` (one row per review)."""
    return f"""
    keywords AS (
        SELECT DISTINCT * FROM (SELECT rule_no, theme, unnest(keywords) AS keyword FROM {rules_table})
        WHERE keyword IS NOT NULL),
    hits AS (SELECT review_id, clean_review, k.* FROM cleaned JOIN keywords k ON {join_condition}),
    tagged AS (
        SELECT review_id,
               coalesce(string_agg(theme, ', ' ORDER BY rule_no), 'General/Other') AS new_themes
        FROM cleaned LEFT JOIN (SELECT DISTINCT review_id, rule_no, theme FROM hits)
             USING (review_id)
        GROUP BY review_id)"""


COLLECTED_TEXT_CTES = text_ctes("collected_reviews", "review")
STORED_TEXT_CTES = text_ctes("reviews", "review_text")

COERCED_RATING = f"coalesce({truncated_int('rating')}, 0)"
THEME_TYPE = """
    CASE WHEN rating >= 4 THEN 'Driver' WHEN rating <= 2 THEN 'Pain Point' ELSE 'Neutral' END"""
IN_LOCALE = "lang = 'en' AND country = 'et'"
IS_COMPLETE = "review IS NOT NULL AND rating IS NOT NULL AND posted_at IS NOT NULL"

TAGGED_FEED = """
    tagged_feed AS (
        SELECT review_id, app_id, lang, country, content AS review, score AS rating, posted_at,
               fetched_at, bank, 'Google Play' AS source
        FROM review_feed JOIN apps USING (app_id))"""

ALIASES = f"""
    aliases AS (
        SELECT alias, first(bank_id ORDER BY by_abbreviation DESC, bank_id DESC) AS bank_id,
               count(DISTINCT bank_id) AS bank_count
        FROM (SELECT {stripped("bank_name")} AS alias, bank_id, false AS by_abbreviation FROM banks
              UNION ALL
              SELECT {stripped("app_name")}, bank_id, false FROM banks
              WHERE NOT {is_blank("app_name")}
              UNION ALL
              SELECT alias, bank_id, true
              FROM abbreviations a JOIN banks b ON a.bank_name = {stripped("b.bank_name")})
        GROUP BY alias)"""

LOAD_CANDIDATES = f"""{ALIASES},
    offered AS (
        SELECT *, bank_id IS NOT NULL AND rating IS NOT NULL
                  AND coalesce(length(sentiment_label) <= 50, true)
                  AND (sentiment_score IS NOT NULL OR coalesce(raw_score = 'nan', true)) AS valid
        FROM (SELECT row_id, review_id, bank_id, review AS review_text,
                     {truncated_int("s.rating")} AS rating,
                     {leading_date("s.review_date")} AS review_date, sentiment_label,
                     try_cast(round({number("s.sentiment_score")}, 4) AS DECIMAL(5, 4))
                         AS sentiment_score,
                     identified_themes, 'Google Play Store' AS source,
                     s.rating AS raw_rating, s.sentiment_score AS raw_score
              FROM staged_reviews s LEFT JOIN aliases ON alias = {stripped("bank")}))"""

_EXPLODED_THEMES = f"""
    SELECT * EXCLUDE (piece), {stripped("piece")} AS theme, {THEME_TYPE} AS theme_type
    FROM (SELECT *, unnest(string_split(identified_themes, ',')) AS piece,
                 generate_subscripts(string_split(identified_themes, ','), 1)::INT AS theme_no
          FROM reviews)"""

MENTIONS = (
    f"mentions AS ({_EXPLODED_THEMES} WHERE {stripped('identified_themes')} != 'nan')"
)

REVIEW_THEMES = f"""
    review_themes AS (
        SELECT DISTINCT * EXCLUDE (theme_no) FROM ({_EXPLODED_THEMES})
        WHERE theme NOT IN ('', 'nan', 'General/Other', 'NLP_FAILED'))"""

RANKED_MENTIONS = f"""
    mention_counts AS (
        SELECT bank_name, theme_type, theme, count(*) AS mention_count
        FROM mentions JOIN banks USING (bank_id) WHERE theme_type != 'Neutral' GROUP BY ALL),
    ranked AS {top("mention_counts", "bank_name, theme_type", "mention_count DESC, theme", 3,
                   "theme_rank")},
    theme_lists AS (
        SELECT bank_name,
               list(theme ORDER BY theme_rank) FILTER (theme_type = 'Driver') AS high_themes,
               list(theme ORDER BY theme_rank) FILTER (theme_type = 'Pain Point') AS low_themes
        FROM ranked GROUP BY bank_name)"""
