"""DuckDB reference queries for the deduplication ``plans``, exhaustively grouping word windows."""

from shelfworth.llm.words import WORD_PATTERN

_WORDS = f"""
SELECT row_number() OVER () AS doc, doc_id,
       regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
FROM documents"""

_PLACED = """
SELECT doc, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM texts"""


def _word_windows_sql(width: int) -> str:
    """Build SQL for sliding windows of up to ``width`` words, one per word in ``texts``.

    The query returns ``doc, start, size, phrase``.
    """
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER text" for offset in range(width))
    return f"""
    SELECT doc, place AS start, size, concat_ws(' ', {lead_exprs}) AS phrase FROM ({_PLACED})
    WINDOW text AS (PARTITION BY doc ORDER BY place)"""


REPEATED_WORDS = f"""
WITH texts AS MATERIALIZED ({_WORDS}),
late AS (
    SELECT doc, start FROM ({_word_windows_sql(13)}) JOIN (SELECT doc, doc_id FROM texts) USING (doc)
    WHERE start + 12 <= size
    QUALIFY rank() OVER (PARTITION BY phrase ORDER BY doc_id NULLS LAST) > 1),
gone AS (SELECT doc, unnest(range(start, start + 13)) AS place FROM late),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM ({_PLACED}) ANTI JOIN gone USING (doc, place) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc)"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS MATERIALIZED ({_WORDS}),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc) AS size
    FROM (
        SELECT doc, phrase AS shingle FROM ({_word_windows_sql(5)}) WHERE start = 1 OR start + 4 <= size
        UNION SELECT doc, '' FROM texts WHERE len(words) = 0)),
links AS MATERIALIZED (
    SELECT one.doc, other.doc AS partner
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc, other.doc, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))),
reached AS (
    SELECT * FROM links
    UNION SELECT reached.doc, links.partner FROM reached JOIN links ON links.doc = reached.partner)
SELECT own.doc_id, min(member.doc_id) AS class_id,
       (SELECT count(*) - 1 FROM links WHERE links.doc = own.doc) AS n_links,
       count(*) AS class_size
FROM texts AS own JOIN reached USING (doc) JOIN texts AS member ON member.doc = partner
GROUP BY own.doc, own.doc_id"""
