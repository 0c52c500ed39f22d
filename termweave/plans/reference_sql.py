"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over views named like the tables
(``corpus_files``, ``corpus_lines``, ``documents``, ``pages``, ``benchmark``,
``query_log``, ``legacy_postings``, ``legacy_hits``, ``judgments``). The test
suite runs them in DuckDB and compares with the Spark jobs.

DuckDB lowers ``İ`` to ``i`` and has no final-sigma rule, while Spark's
``lower`` follows the JVM's full Unicode mapping; ``LOWER`` below applies
those two mappings first so both engines cut the same terms.
"""

# Lower-casing with the JVM's special cases for dotted capital I and final sigma.
LOWER = (
    "lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
    "'([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}])Σ([^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]|$)', '\\1ς\\2', 'g'))"
)
# Word run with the blanks it absorbs; the same rule as the Spark tokenizer.
WORD = "[ \\t\\x0B\\f]*([\\p{L}\\p{Nd}_][\\p{L}\\p{Nd}\\p{Mn}_]*)[ \\t\\x0B\\f]*"


def _terms(x: str) -> str:
    lowered = LOWER.format(x=x)
    return (
        f"regexp_split_to_array(regexp_replace({lowered}, '{WORD}', chr(10) || '\\1' || chr(10), 'g'), "
        "'[\\r\\n]+')"
    )


def _pieces(x: str) -> str:
    return f"regexp_split_to_array({LOWER.format(x=x)}, '[ \\t\\n\\r\\x0B\\f]+')"


def _snapshot(doc_id: str = "base", extra_filter: str = "TRUE") -> str:
    ids = {
        "base": "regexp_extract(path, '[^/]*$')",
        "lower": LOWER.format(x="regexp_extract(path, '[^/]*$')"),
        "path": "path",
    }[doc_id]
    return f"""
events AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id) AS copy_no FROM corpus_files) WHERE copy_no = 1),
decided AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS version_no
  FROM events),
held AS (
  SELECT path, file_id, modified_at, {ids} AS doc_id FROM decided
  WHERE version_no = 1 AND op = 'put' AND left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')
    AND {extra_filter}),
doc_lines AS (
  SELECT DISTINCT h.doc_id, l.file_id, l.line_no, l.line FROM corpus_lines l JOIN held h USING (file_id)),
tokens AS (
  SELECT doc_id, term FROM (SELECT doc_id, unnest({_terms('line')}) AS term FROM doc_lines) WHERE term <> ''),
counts AS (SELECT term, doc_id, count(*) AS term_count FROM tokens GROUP BY term, doc_id),
n AS (SELECT count(DISTINCT doc_id) AS n_docs FROM held),
doc_freq AS (SELECT term, count(*) AS doc_freq FROM counts GROUP BY term),
weights AS (
  SELECT c.term, c.doc_id, c.term_count, 1 + log10(c.term_count) AS tf, d.doc_freq,
         log10(1 + n.n_docs // d.doc_freq) AS idf,
         (1 + log10(c.term_count)) * log10(1 + n.n_docs // d.doc_freq) AS tfidf,
         (1 + log10(c.term_count)) * log10(1 + n.n_docs / d.doc_freq) AS tfidf_real
  FROM counts c JOIN doc_freq d USING (term) CROSS JOIN n)"""


def _documents(table: str, id_col: str, text_col: str) -> str:
    return f"""
tokens AS (
  SELECT {id_col} AS doc_id, term FROM (
    SELECT {id_col}, unnest({_terms(text_col)}) AS term FROM {table}) WHERE term <> ''),
counts AS (SELECT term, doc_id, count(*) AS term_count FROM tokens GROUP BY term, doc_id),
n AS (SELECT count(*) AS n_docs FROM {table}),
doc_freq AS (SELECT term, count(*) AS doc_freq FROM counts GROUP BY term),
weights AS (
  SELECT c.term, c.doc_id, (1 + log10(c.term_count)) * log10(1 + n.n_docs // d.doc_freq) AS tfidf
  FROM counts c JOIN doc_freq d USING (term) CROSS JOIN n)"""


def _query_hits(weight: str, query: str) -> str:
    literal = query.replace("'", "''")
    return f"""
pieces AS (SELECT unnest({_pieces(f"'{literal}'")}) AS term),
matched AS (SELECT term, count(*) AS times FROM pieces WHERE term <> '' GROUP BY term),
hits AS (SELECT w.doc_id, sum(w.{weight} * m.times) AS score FROM weights w JOIN matched m USING (term)
         GROUP BY w.doc_id)"""


SNAPSHOT_DOCUMENTS = f"""WITH {_snapshot()},
line_counts AS (SELECT doc_id, count(*) AS n_lines FROM doc_lines GROUP BY doc_id)
SELECT h.doc_id, count(*) AS n_files, coalesce(any_value(lc.n_lines), 0) AS n_lines,
       max(h.modified_at) AS last_modified
FROM held h LEFT JOIN line_counts lc USING (doc_id) GROUP BY h.doc_id"""

CORPUS_SIZE = f"WITH {_snapshot()} SELECT n_docs FROM n"

WORD_COUNTS = f"WITH {_snapshot()} SELECT term, doc_id, term_count FROM counts"

TERM_FREQUENCIES = f"WITH {_snapshot()} SELECT term, doc_id, tf FROM weights"

TFIDF_INDEX = f"WITH {_snapshot()} SELECT term, doc_id, tfidf FROM weights"

FULL_INDEX = f"WITH {_snapshot()} SELECT term, doc_id, term_count, tf, tfidf FROM weights"

TFIDF_REAL_IDF_INDEX = f"WITH {_snapshot()} SELECT term, doc_id, tfidf_real AS tfidf FROM weights"

DOCUMENT_FREQUENCY = f"WITH {_snapshot()} SELECT term, doc_freq FROM doc_freq"

INVERSE_DOCUMENT_FREQUENCY = f"WITH {_snapshot()} SELECT DISTINCT term, idf FROM weights"

VOCABULARY_STATS = f"""WITH {_snapshot()}
SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_freq, any_value(idf) AS idf,
       max(term_count) AS max_count
FROM weights GROUP BY term"""

DOCUMENT_STATS = f"""WITH {_snapshot()},
per_doc AS (
  SELECT doc_id, sum(term_count)::BIGINT AS n_terms, count(*) AS n_distinct,
         sum(CASE WHEN regexp_matches(term, '^[\\p{{L}}\\p{{Nd}}_]') THEN term_count ELSE 0 END)::BIGINT
           AS n_word_terms,
         1 + log10(max(term_count)) AS max_tf
  FROM counts GROUP BY doc_id)
SELECT d.doc_id, coalesce(p.n_terms, 0) AS n_terms, coalesce(p.n_distinct, 0) AS n_distinct,
       coalesce(p.n_word_terms, 0) AS n_word_terms, p.max_tf
FROM (SELECT DISTINCT doc_id FROM held) d LEFT JOIN per_doc p USING (doc_id)""".replace("{{", "{").replace("}}", "}")

LOWER_IDS_INDEX = f"WITH {_snapshot('lower')} SELECT term, doc_id, tfidf FROM weights"

PATH_IDS_INDEX = f"WITH {_snapshot('path')} SELECT term, doc_id, tfidf FROM weights"

UNION_WORD_COUNTS = f"""WITH {_snapshot()}
SELECT term, doc_id, count(*) AS term_count FROM (
  SELECT l.doc_id, unnest({_terms('l.line')}) AS term
  FROM doc_lines l JOIN held h USING (file_id)
  WHERE split_part(h.path, '/', 3) IN ('essays', 'mail'))
WHERE term <> '' GROUP BY term, doc_id"""

TOKENIZED_LINES = f"""
SELECT file_id, line_no, CAST(pos AS INTEGER) AS pos, term FROM (
  SELECT file_id, line_no, generate_subscripts(terms, 1) AS pos, unnest(terms) AS term FROM (
    SELECT file_id, line_no, list_filter({_terms('line')}, lambda t: t <> '') AS terms
    FROM (SELECT DISTINCT file_id, line_no, line FROM corpus_lines)))"""

QUERY_TERMS = f"""
SELECT query_id, CAST(pos AS INTEGER) AS pos, term FROM (
  SELECT query_id, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS term FROM (
    SELECT query_id, list_filter({_pieces('query')}, lambda t: t <> '') AS pieces
    FROM (SELECT DISTINCT ON (query_id) query_id, query FROM query_log)))"""


def search_sql(query: str, weight: str = "tfidf") -> str:
    """Hits of one query over the current corpus index, summing ``weight``."""
    cast = "::BIGINT" if weight == "term_count" else ""
    return f"WITH {_snapshot()}, {_query_hits(weight, query)} SELECT doc_id, score{cast} AS score FROM hits"


def ranked_search_sql(query: str, k: int | None = None) -> str:
    """Ranked hits of one query (optionally the first ``k``)."""
    limit = f"WHERE rank <= {k}" if k is not None else ""
    return f"""WITH {_snapshot()}, {_query_hits('tfidf', query)}
SELECT * FROM (
  SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id ASC) AS rank FROM hits)
{limit}"""


def term_postings_sql(query: str) -> str:
    """Index rows matched by each piece of one query."""
    literal = query.replace("'", "''")
    return f"""WITH {_snapshot()},
pieces AS (SELECT CAST(generate_subscripts(p, 1) AS INTEGER) AS pos, unnest(p) AS term
           FROM (SELECT list_filter({_pieces(f"'{literal}'")}, lambda t: t <> '') AS p))
SELECT pieces.pos, pieces.term, w.doc_id, w.tfidf FROM pieces JOIN weights w USING (term)"""


DOCUMENTS_TFIDF = f"WITH {_documents('documents', 'doc_id', 'text')} SELECT term, doc_id, tfidf FROM weights"

PAGES_TFIDF = (
    f"WITH {_documents('pages', 'page_id', 'html')} SELECT term, doc_id AS page_id, tfidf FROM weights"
)


def documents_ranked_search_sql(query: str) -> str:
    """Ranked hits of one query over the shared documents table."""
    return f"""WITH {_documents('documents', 'doc_id', 'text')}, {_query_hits('tfidf', query)}
SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id ASC) AS rank FROM hits"""


def pages_ranked_search_sql(query: str) -> str:
    """Ranked hits of one query over raw web pages."""
    return f"""WITH {_documents('pages', 'page_id', 'html')}, {_query_hits('tfidf', query)}
SELECT doc_id AS page_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id ASC) AS rank FROM hits"""


BENCHMARK_SEARCH = f"""WITH {_documents('documents', 'doc_id', 'text')},
pieces AS (SELECT item_id, unnest({_pieces('text')}) AS term FROM benchmark),
matched AS (SELECT item_id, term, count(*) AS times FROM pieces WHERE term <> '' GROUP BY item_id, term),
hits AS (SELECT m.item_id, w.doc_id, sum(w.tfidf * m.times) AS score
         FROM weights w JOIN matched m USING (term) GROUP BY m.item_id, w.doc_id)
SELECT item_id, doc_id, score,
       row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id ASC) AS rank
FROM hits"""

# Stored postings lines: TERM#####DOC<TAB>VALUE split at the last tab and the last ##### before it.
_POSTING = "^(.*)#####([^\\t]*)\\t([^\\t]*)$"
_DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = "^[+-]?[0-9]+$"

LEGACY_POSTINGS = f"""
SELECT dataset, part_file, line_no, regexp_extract(line, '{_POSTING}', 1) AS term,
       regexp_extract(line, '{_POSTING}', 2) AS doc_id,
       CAST(regexp_extract(line, '{_POSTING}', 3) AS DOUBLE) AS value
FROM (SELECT DISTINCT ON (dataset, part_file, line_no) * FROM legacy_postings)
WHERE regexp_matches(line, '{_POSTING}', 's') AND regexp_extract(line, '{_POSTING}', 2) <> ''
  AND CASE WHEN dataset = 'wordcount' THEN regexp_matches(regexp_extract(line, '{_POSTING}', 3), '{_INTEGER}')
           ELSE regexp_matches(regexp_extract(line, '{_POSTING}', 3), '{_DECIMAL}') END"""

_HIT = "^(.*)\\t([^\\t]*)$"

LEGACY_HITS = f"""
SELECT run, line_no, regexp_extract(line, '{_HIT}', 1) AS doc_id,
       CAST(regexp_extract(line, '{_HIT}', 2) AS DOUBLE) AS score
FROM (SELECT DISTINCT ON (run, line_no) * FROM legacy_hits)
WHERE regexp_matches(line, '{_HIT}', 's') AND regexp_extract(line, '{_HIT}', 1) <> ''
  AND regexp_matches(regexp_extract(line, '{_HIT}', 2), '{_DECIMAL}')"""

HITS_MAX_PER_DOC = f"""
SELECT run, doc_id, max(score) AS score, count(*) AS n_lines FROM ({LEGACY_HITS}) GROUP BY run, doc_id"""

RANKED_STORED_HITS = f"""
WITH valid AS ({LEGACY_HITS}),
all_lines AS (SELECT DISTINCT run, line_no FROM legacy_hits),
bad_runs AS (SELECT DISTINCT a.run FROM all_lines a ANTI JOIN valid v USING (run, line_no)),
best AS (SELECT run, doc_id, max(score) AS score FROM valid ANTI JOIN bad_runs USING (run) GROUP BY run, doc_id)
SELECT run, doc_id, score, row_number() OVER (PARTITION BY run ORDER BY score DESC, doc_id ASC) AS rank
FROM best"""

STORED_TF_INDEX = f"""
WITH p AS ({LEGACY_POSTINGS}),
tf AS (SELECT term, doc_id, max(value) AS tf FROM p WHERE dataset = 'tf' GROUP BY term, doc_id),
n AS (SELECT count(DISTINCT doc_id) AS n_docs FROM p WHERE dataset = 'tf'),
df AS (SELECT term, count(*) AS doc_freq FROM tf GROUP BY term)
SELECT tf.term, tf.doc_id, tf.tf * log10(1 + n.n_docs // df.doc_freq) AS tfidf
FROM tf JOIN df USING (term) CROSS JOIN n"""


def legacy_index_search_sql(query: str) -> str:
    """Hits of one query straight from the stored TF-IDF export."""
    literal = query.replace("'", "''")
    return f"""
WITH p AS ({LEGACY_POSTINGS}),
pieces AS (SELECT unnest({_pieces(f"'{literal}'")}) AS term),
matched AS (SELECT term, count(*) AS times FROM pieces WHERE term <> '' GROUP BY term)
SELECT p.doc_id, sum(p.value * m.times) AS score
FROM p JOIN matched m USING (term) WHERE p.dataset = 'tfidf' GROUP BY p.doc_id"""


_LOG_KEYS = f"""
log AS (SELECT DISTINCT ON (query_id) * FROM query_log),
keyed AS (SELECT query_id, session_id, submitted_at,
                 coalesce(array_to_string(list_filter({_pieces('query')}, lambda t: t <> ''), ' '), '') AS key
          FROM log)"""


def _log_hits(weights_cte: str) -> str:
    return f"""{weights_cte}, {_LOG_KEYS},
keys AS (SELECT DISTINCT key FROM keyed WHERE key <> ''),
kp AS (SELECT key, term, count(*) AS times FROM (SELECT key, unnest(string_split(key, ' ')) AS term FROM keys)
       GROUP BY key, term),
key_hits AS (SELECT kp.key, w.doc_id, sum(w.tfidf * kp.times) AS score
             FROM weights w JOIN kp USING (term) GROUP BY kp.key, w.doc_id)"""


LOG_HITS = f"""WITH {_log_hits(_snapshot())}
SELECT k.query_id, h.doc_id, h.score FROM keyed k JOIN key_hits h USING (key)"""

LOG_TOP_HITS = f"""WITH {_log_hits(_snapshot())},
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY round(score, 6) DESC, doc_id) AS rank
           FROM key_hits)
SELECT k.query_id, r.doc_id, r.score, r.rank FROM keyed k JOIN ranked r USING (key) WHERE r.rank <= 10"""

SNIPPETS = f"""WITH {_log_hits(_snapshot())},
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY round(score, 6) DESC, doc_id) AS rank
           FROM key_hits),
asked AS (SELECT DISTINCT key, unnest(string_split(key, ' ')) AS term FROM ranked),
line_terms AS (SELECT DISTINCT doc_id, file_id, line_no, unnest({_terms('line')}) AS term FROM doc_lines),
matched AS (
  SELECT r.key, r.doc_id, r.rank, t.file_id, t.line_no, count(*)::INTEGER AS n_matched
  FROM ranked r JOIN asked a USING (key) JOIN line_terms t ON t.doc_id = r.doc_id AND t.term = a.term
  WHERE r.rank <= 10 GROUP BY ALL),
best AS (
  SELECT DISTINCT ON (m.key, m.doc_id) m.* FROM matched m JOIN held h USING (file_id)
  ORDER BY m.key, m.doc_id, m.n_matched DESC, h.path, m.line_no)
SELECT k.query_id, b.doc_id, b.rank, b.file_id, b.line_no, b.n_matched, l.line
FROM keyed k JOIN best b USING (key) JOIN doc_lines l USING (file_id, line_no)"""

QUERY_RESULT_SUMMARY = f"""WITH {_log_hits(_snapshot())},
per_key AS (SELECT key, count(*) AS n_hits, max(score) AS top_score FROM key_hits GROUP BY key)
SELECT k.query_id,
       CAST(CASE WHEN k.key = '' THEN 0 ELSE len(string_split(k.key, ' ')) END AS INTEGER) AS n_terms,
       coalesce(p.n_hits, 0) AS n_hits, p.top_score, coalesce(p.n_hits, 0) = 0 AS zero_result
FROM keyed k LEFT JOIN per_key p USING (key)"""

ZERO_RESULT_QUERIES = f"""WITH {_log_hits(_snapshot())}
SELECT key AS query_text, count(*) AS n_queries, count(DISTINCT session_id) AS n_sessions,
       min(submitted_at) AS first_seen
FROM keyed WHERE key <> '' AND key NOT IN (SELECT key FROM key_hits) GROUP BY key"""

POPULAR_QUERIES = f"""WITH {_LOG_KEYS}
SELECT * FROM (
  SELECT query_text, n_queries, n_sessions,
         CAST(row_number() OVER (ORDER BY n_queries DESC, query_text) AS INTEGER) AS rank
  FROM (SELECT key AS query_text, count(*) AS n_queries, count(DISTINCT session_id) AS n_sessions
        FROM keyed WHERE key <> '' GROUP BY key))
WHERE rank <= 50"""

JUDGMENT_CONSENSUS = f"""
WITH j AS (
  SELECT trim(regexp_replace({LOWER.format(x='query')}, '[ \\t\\n\\r\\x0B\\f]+', ' ', 'g')) AS qk, * FROM judgments
  WHERE grade IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qk, file_id, assessor_id
                                              ORDER BY judged_at DESC, judgment_id DESC) AS rn FROM j)
  WHERE rn = 1)
SELECT qk AS query, file_id, CAST(ceil(quantile_cont(grade, 0.5)) AS INTEGER) AS grade,
       count(*) AS n_assessors, min(grade) <> max(grade) AS disagree
FROM latest GROUP BY qk, file_id"""

DOC_KEYWORDS = f"""WITH {_snapshot()}
SELECT doc_id, term, tfidf, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 6) DESC, term) AS rank FROM weights)
WHERE rank <= 10"""

TERM_TOP_DOCUMENTS = f"""WITH {_snapshot()}
SELECT term, doc_id, tfidf, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY round(tfidf, 6) DESC, doc_id) AS rank FROM weights)
WHERE rank <= 10"""

INGEST_FAULTS = """
WITH ev AS (SELECT file_id, count(*) AS rows, max(op) AS op, max(size_bytes) AS size_bytes,
                   sum(CASE WHEN arrived_at > modified_at + INTERVAL 1 HOUR THEN 1 ELSE 0 END) AS late_rows
            FROM corpus_files GROUP BY file_id),
lr AS (SELECT file_id, line_no, count(*) AS copies, count(*) FILTER (WHERE line IS NULL) AS nulls
       FROM corpus_lines GROUP BY file_id, line_no),
pf AS (SELECT file_id, sum(copies) AS lines, sum(CASE WHEN copies > 1 THEN copies ELSE 0 END) AS repeated,
              sum(nulls) AS nulls FROM lr GROUP BY file_id),
b AS (SELECT coalesce(ev.file_id, pf.file_id) AS file_id, * EXCLUDE (file_id) FROM ev FULL JOIN pf USING (file_id))
SELECT 'repeated_event' AS "check", file_id, rows::BIGINT AS n FROM b WHERE rows > 1
UNION ALL SELECT 'orphan_lines', file_id, lines::BIGINT FROM b WHERE rows IS NULL
UNION ALL SELECT 'missing_lines', file_id, rows::BIGINT FROM b WHERE op = 'put' AND size_bytes > 0 AND lines IS NULL
UNION ALL SELECT 'lines_on_delete', file_id, lines::BIGINT FROM b WHERE op = 'delete' AND lines IS NOT NULL
UNION ALL SELECT 'repeated_line', file_id, repeated::BIGINT FROM b WHERE repeated > 0
UNION ALL SELECT 'null_line', file_id, nulls::BIGINT FROM b WHERE nulls > 0
UNION ALL SELECT 'late_arrival', file_id, late_rows::BIGINT FROM b WHERE late_rows > 0"""

DOC_ID_COLLISIONS = f"""WITH {_snapshot()}
SELECT lower(doc_id) AS folded_name, count(*) AS n_paths, count(DISTINCT doc_id) AS n_names,
       list_sort(list(path)) AS paths
FROM held GROUP BY lower(doc_id) HAVING count(*) >= 2"""

FILE_VERSION_HISTORY = """
WITH events AS (SELECT DISTINCT ON (file_id) * FROM corpus_files),
iv AS (SELECT path, file_id, op, modified_at AS valid_from,
              lead(modified_at) OVER (PARTITION BY path ORDER BY modified_at, file_id) AS valid_to FROM events)
SELECT path, file_id, valid_from, valid_to, valid_to IS NULL AS is_current FROM iv WHERE op = 'put'"""

CORPUS_GROWTH = f"""
WITH events AS (SELECT DISTINCT ON (file_id) *, (modified_at AT TIME ZONE 'UTC')::DATE AS event_day FROM corpus_files),
days AS (SELECT DISTINCT event_day AS day FROM events),
decided AS (SELECT DISTINCT ON (d.day, e.path) d.day, e.* FROM days d JOIN events e ON e.event_day <= d.day
            ORDER BY d.day, e.path, e.modified_at DESC, e.file_id DESC),
held AS (SELECT day, file_id, regexp_extract(path, '[^/]*$') AS doc_id FROM decided
         WHERE op = 'put' AND left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')),
terms AS (SELECT DISTINCT file_id, term FROM (SELECT file_id, unnest({_terms('line')}) AS term FROM corpus_lines)
          WHERE term <> ''),
sizes AS (SELECT day, count(DISTINCT doc_id) AS n_docs FROM held GROUP BY day),
found AS (SELECT day, count(DISTINCT term) AS n_terms, count(DISTINCT (term, doc_id)) AS n_postings
          FROM held JOIN terms USING (file_id) GROUP BY day)
SELECT day, coalesce(n_docs, 0), coalesce(n_terms, 0), coalesce(n_postings, 0)
FROM days LEFT JOIN sizes USING (day) LEFT JOIN found USING (day)"""

INDEX_AS_OF = (
    f"WITH {_snapshot(extra_filter='TRUE')} SELECT term, doc_id, tfidf FROM weights"
).replace("FROM corpus_files) WHERE copy_no = 1)", "FROM corpus_files) WHERE copy_no = 1\n    AND modified_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00')")


def _index_at(moment: str) -> str:
    return _snapshot().replace(
        "FROM corpus_files) WHERE copy_no = 1)",
        f"FROM corpus_files) WHERE copy_no = 1\n    AND modified_at <= TIMESTAMPTZ '{moment}+00')",
    )


INDEX_DIFF = f"""
WITH old AS (WITH {_index_at('2026-03-01 00:00:00')} SELECT term, doc_id, tfidf FROM weights),
new AS (WITH {_index_at('2026-06-01 00:00:00')} SELECT term, doc_id, tfidf FROM weights)
SELECT coalesce(o.term, n.term) AS term, coalesce(o.doc_id, n.doc_id) AS doc_id,
       o.tfidf AS old_tfidf, n.tfidf AS new_tfidf,
       CASE WHEN o.tfidf IS NULL THEN 'added' WHEN n.tfidf IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL JOIN new n ON o.term = n.term AND o.doc_id = n.doc_id
WHERE o.tfidf IS NULL OR n.tfidf IS NULL OR abs(o.tfidf - n.tfidf) > 1e-12"""

STREAM_WORD_COUNTS = f"""
SELECT file_id, term, count(*) AS term_count FROM (
  SELECT file_id, unnest({_terms('line')}) AS term FROM (SELECT DISTINCT file_id, line_no, line FROM corpus_lines))
WHERE term <> '' GROUP BY file_id, term"""

QUERY_VOLUME = """
WITH q AS (SELECT DISTINCT ON (query_id) * FROM query_log ORDER BY query_id, received_at),
o AS (SELECT *, max(submitted_at) OVER (ORDER BY received_at, query_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM q),
w AS (SELECT *, to_timestamp(floor(epoch(submitted_at) / 300) * 300) AS ws FROM o)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, count(DISTINCT query_id) AS n_queries,
       count(DISTINCT session_id) AS n_sessions
FROM w WHERE NOT coalesce(ws + INTERVAL 5 MINUTE <= seen - INTERVAL 10 MINUTE, false) GROUP BY ws"""

INCREMENTAL_INDEX = f"WITH {_snapshot()} SELECT term, doc_id, term_count, tfidf FROM weights"


def phrase_search_sql(terms: list[str]) -> str:
    """Documents that hold ``terms`` one after another, ranked."""
    literals = ["'" + term.replace("'", "''") + "'" for term in terms]
    follow = " AND ".join(f"lead(term, {i}) OVER w = {term}" if i else f"term = {term}" for i, term in enumerate(literals))
    return f"""WITH {_snapshot()},
cut AS (SELECT doc_id, file_id, line_no, {_terms('line')} AS terms FROM doc_lines WHERE line IS NOT NULL),
placed AS (SELECT doc_id, file_id, line_no, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM cut),
starts AS (
  SELECT doc_id, coalesce({follow}, false) AS found FROM placed WHERE term <> ''
  WINDOW w AS (PARTITION BY file_id ORDER BY line_no, pos)),
hits AS (SELECT doc_id, count(*) AS n_matches FROM starts WHERE found GROUP BY doc_id)
SELECT doc_id, n_matches, (1 + log10(n_matches)) * log10(1 + n.n_docs // (SELECT count(*) FROM hits)) AS score,
       row_number() OVER (ORDER BY n_matches DESC, doc_id) AS rank
FROM hits CROSS JOIN n"""


def wildcard_search_sql(query: str) -> str:
    """Documents with terms that fit the word patterns of ``query``, ranked."""
    literal = query.replace("'", "''")
    like = "replace(replace(replace(replace(piece, '!', '!!'), '%', '!%'), '_', '!_'), '*', '%')"
    return f"""WITH {_snapshot()},
pieces AS (SELECT piece, count(*) AS times FROM (SELECT unnest({_pieces(f"'{literal}'")}) AS piece)
           WHERE piece <> '' GROUP BY piece),
fitting AS (SELECT term, sum(times) AS times FROM doc_freq JOIN pieces ON term LIKE {like} ESCAPE '!' GROUP BY term),
hits AS (SELECT doc_id, sum(tfidf * times) AS score, count(*) AS n_terms FROM weights JOIN fitting USING (term)
         GROUP BY doc_id)
SELECT doc_id, score, n_terms, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank FROM hits"""


MERGED_INDEX = f"""WITH {_snapshot()},
old AS (SELECT term, doc_id, value FROM ({LEGACY_POSTINGS}) WHERE dataset = 'wordcount'),
merged AS (
  SELECT term, doc_id, sum(term_count)::BIGINT AS term_count FROM (
    SELECT term, doc_id, value::BIGINT AS term_count FROM old UNION ALL SELECT term, doc_id, term_count FROM counts)
  GROUP BY term, doc_id),
frequency AS (SELECT term, count(*) AS doc_freq FROM merged GROUP BY term),
names AS (SELECT count(*) AS n_docs FROM (SELECT doc_id FROM old UNION SELECT doc_id FROM held))
SELECT term, doc_id, term_count,
       CASE WHEN term_count < 1 THEN 0 ELSE 1 + log10(greatest(term_count, 1)) END
         * log10(1 + names.n_docs // doc_freq) AS tfidf
FROM merged JOIN frequency USING (term) CROSS JOIN names"""

STANDING_MATCHES = f"""WITH {_LOG_KEYS},
asked AS (SELECT key, unnest(list_distinct(string_split(key, ' '))) AS term FROM (SELECT DISTINCT key FROM keyed WHERE key <> '')),
sizes AS (SELECT key, count(*) AS n FROM asked GROUP BY key),
puts AS (SELECT DISTINCT file_id, regexp_extract(path, '[^/]*$') AS doc_id FROM corpus_files WHERE op = 'put'),
words AS (SELECT DISTINCT file_id, unnest({_terms('line')}) AS term FROM corpus_lines),
found AS (SELECT file_id, key, count(*) AS n FROM words JOIN asked USING (term) GROUP BY file_id, key)
SELECT file_id, key AS query_text, doc_id FROM found JOIN sizes USING (key, n) JOIN puts USING (file_id)
WHERE left(doc_id, 1) NOT IN ('_', '.')"""

SIMILAR_DOCUMENTS = f"""WITH {_snapshot()},
scaled AS (SELECT term, doc_id, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc_id)) AS part FROM weights),
pairs AS (SELECT a.doc_id, b.doc_id AS similar_doc_id, sum(a.part * b.part) AS similarity
          FROM scaled a JOIN scaled b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(similarity, 6) DESC, similar_doc_id) AS rank
               FROM pairs) WHERE rank <= 10"""

RANKING_CHANGES = f"""WITH {_snapshot()}, {_LOG_KEYS},
keys AS (SELECT DISTINCT key FROM keyed WHERE key <> ''),
pieces AS (SELECT key, unnest(string_split(key, ' ')) AS term FROM keys),
scores AS (SELECT key, doc_id, round(sum(tfidf), 6) AS a, round(sum(tfidf_real), 6) AS b
           FROM pieces JOIN weights USING (term) GROUP BY key, doc_id),
pairs AS (SELECT key, sign(x.a - y.a) AS a, sign(x.b - y.b) AS b FROM scores x JOIN scores y USING (key) WHERE x.doc_id < y.doc_id),
compared AS (SELECT key, count(*) FILTER (a * b < 0) AS n_swapped, sum(a * b) AS balance, sum(a * a) AS in_a, sum(b * b) AS in_b
             FROM pairs GROUP BY key),
hits AS (SELECT key, count(*) AS n_hits FROM scores GROUP BY key)
SELECT key, coalesce(n_hits, 0), coalesce(n_swapped, 0), CASE WHEN in_a * in_b > 0 THEN balance / sqrt(in_a * in_b) END
FROM keys LEFT JOIN hits USING (key) LEFT JOIN compared USING (key)"""
