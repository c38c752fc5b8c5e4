"""DuckDB statements for the results that SQL can state. The tests compare the two.

They run on a view named `documents`.
"""

_NGRAM_LIMITS = {2: 0.9, 3: 0.6, 5: 0.5, 10: 0.4}


def _ngram_coverage_sql(n: int) -> str:
    """A table of each document's words inside a repeated n-gram, and their characters."""
    gram = " || ' ' || ".join(f"lead(word, {step}) OVER w" for step in range(n))
    return f"""
covered{n} AS (
    SELECT doc_id, count(*) AS words, sum(length(word)) AS chars
    FROM placed SEMI JOIN (
        SELECT doc_id, unnest(range(place, place + {n})) AS place
        FROM (
            SELECT doc_id, place FROM (
                SELECT doc_id, place, {gram} AS gram
                FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
            )
            WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
        )
    ) USING (doc_id, place)
    GROUP BY doc_id
)"""


def _render_per_ngram_length(template: str, separator: str = " ") -> str:
    return separator.join(
        template.format(n=n, limit=limit) for n, limit in _NGRAM_LIMITS.items()
    )


_DUP_SHARE_TEMPLATE = (
    "coalesce(covered{n}.chars, 0) / greatest(word_chars, 1) AS dup_{n}gram_share"
)

REPETITION_VERDICTS_SQL = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
{",".join(map(_ngram_coverage_sql, _NGRAM_LIMITS))},
distinct_lines AS (
    SELECT doc_id, count(*) AS n, length(trim(line, E' \t\r' || chr(11) || chr(12))) AS chars
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id, line
),
lines AS (
    SELECT doc_id, sum(n - 1) AS n, sum((n - 1) * chars) / sum(n * chars) AS share
    FROM distinct_lines GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
           len(split.words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(lines.n, 0)::BIGINT AS n_dup_lines,
           coalesce(covered3.words, 0) AS n_repeat_words,
           coalesce(lines.share, 0) AS dup_line_share,
           {_render_per_ngram_length(_DUP_SHARE_TEMPLATE, ", ")}
    FROM split LEFT JOIN lines USING (doc_id) {_render_per_ngram_length("LEFT JOIN covered{n} USING (doc_id)")}
),
judged AS (
    SELECT *, CASE
        WHEN n_words < 50 THEN 'too_short'
        WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_words'
        {_render_per_ngram_length("WHEN dup_{n}gram_share > {limit} THEN 'repeated_{n}grams'")}
        WHEN dup_line_share > 0.3 THEN 'repeated_lines'
        WHEN n_symbols > 0.2::DOUBLE * n_words THEN 'symbols'
    END AS reason
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       coalesce(reason IN ('too_short', 'repeated_words'), false) AS base_failed,
       reason IS NULL AS kept, reason, dup_line_share, {_render_per_ngram_length("dup_{n}gram_share", ", ")}
FROM judged
"""
