"""Reference SQL (DuckDB dialect) for the typing-assistant jobs, over views
``sentences`` and ``typing_events``.  Tests compare the Spark jobs with it.
"""

# White space as Python's str.isspace() knows it, spelled out for RE2.
_WS = r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _norm(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '[^\\p{{L}}\\p{{N}}_{_WS}]', '', 'g')"


def _pieces(expr: str) -> str:
    return f"list_filter(regexp_split_to_array({expr}, '[{_WS}]+'), lambda x: x <> '')"


def _tokens(expr: str) -> str:
    return _pieces(_norm(expr))


CORPUS_TOKENS_SQL = f"""
SELECT sentence_id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT sentence_id, unnest(tk) AS token, generate_subscripts(tk, 1) AS pos
  FROM (SELECT sentence_id, {_tokens('text')} AS tk FROM sentences WHERE text IS NOT NULL))
"""

VOCABULARY_INDEX_SQL = f"""
SELECT word, CAST(row_number() OVER (ORDER BY word) - 1 AS INTEGER) AS word_id
FROM (SELECT DISTINCT token AS word FROM ({CORPUS_TOKENS_SQL}))
"""

NGRAM_COUNTS_SQL = f"""
WITH t AS (SELECT sentence_id, {_tokens('text')} AS tk FROM sentences WHERE text IS NOT NULL),
p AS (SELECT sentence_id, n, list_concat(list_transform(range(n - 1), lambda x: '<s>'), tk, ['</s>']) AS p
      FROM t, (VALUES (2), (3)) v(n)),
occ AS (SELECT sentence_id, n, i, p[i + 1 : i + n - 1] AS context, p[i + n] AS next_word
        FROM p, unnest(range(0, len(p) - n + 1)) AS r(i))
SELECT CAST(n AS INTEGER) AS n, context, next_word, count(*) AS count,
       min({{'s': sentence_id, 'i': i}}).s AS first_sentence_id,
       CAST(min({{'s': sentence_id, 'i': i}}).i AS INTEGER) AS first_index
FROM occ GROUP BY n, context, next_word
"""

_EVENTS = "(SELECT * FROM typing_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)"

_FOLLOWERS = f"""
SELECT n, context, list_filter(list(next_word ORDER BY rk), lambda x: x <> '</s>') AS words FROM (
  SELECT *, row_number() OVER (PARTITION BY n, context ORDER BY count DESC, first_sentence_id, first_index) AS rk
  FROM ({NGRAM_COUNTS_SQL})) WHERE rk <= 3 GROUP BY n, context
"""


def _suggest(events_sql: str) -> str:
    tk = _tokens("coalesce(text, '')")
    return f"""
WITH f AS ({_FOLLOWERS}),
e AS (SELECT event_id, list_concat(['<s>', '<s>'], {tk})[-2:] AS c3, list_concat(['<s>'], {tk})[-1:] AS c2
      FROM {events_sql})
SELECT e.event_id, coalesce(f3.words, f2.words, ['the', 'and', 'to']) AS words
FROM e LEFT JOIN f f3 ON f3.n = 3 AND f3.context = e.c3 LEFT JOIN f f2 ON f2.n = 2 AND f2.context = e.c2
"""


NGRAM_SUGGEST_SQL = f"""
SELECT event_id, CAST(rank AS INTEGER) AS rank, word FROM (
  SELECT event_id, unnest(words) AS word, generate_subscripts(words, 1) AS rank FROM ({_suggest(_EVENTS)}))
"""

_AUTOCORRECT = f"""
WITH v AS ({VOCABULARY_INDEX_SQL}),
e AS (SELECT event_id, {_pieces('text')}[-1] AS last_word FROM {_EVENTS}
      WHERE text IS NOT NULL AND regexp_matches(text, '[^{_WS}]')),
u AS (SELECT DISTINCT last_word AS w FROM e WHERE last_word NOT IN (SELECT word FROM v)),
tc AS (SELECT w, term, count(*) AS c FROM (
         SELECT w, unnest(regexp_extract_all(lower(w), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM u) GROUP BY w, term),
sc AS (SELECT w, word, word_id, c / sqrt(sum(c * c) OVER (PARTITION BY w)) AS score
       FROM tc JOIN v ON v.word = tc.term),
best AS (SELECT w, word, score FROM sc QUALIFY row_number() OVER (PARTITION BY w ORDER BY score DESC, word_id) = 1)
SELECT e.event_id, e.last_word,
       CASE WHEN e.last_word IN (SELECT word FROM v) THEN e.last_word
            ELSE coalesce(best.word, (SELECT word FROM v WHERE word_id = 0)) END AS corrected,
       CASE WHEN e.last_word IN (SELECT word FROM v) THEN NULL ELSE coalesce(best.score, 0.0) END AS score
FROM e LEFT JOIN best ON best.w = e.last_word
"""

AUTOCORRECT_LAST_WORD_SQL = _AUTOCORRECT

_CORRECTED_NGRAM = f"""
WITH a AS ({_AUTOCORRECT}),
ev AS (SELECT * FROM {_EVENTS} WHERE method = 'ngram'),
c AS (SELECT ev.event_id, ev.text AS typed,
        CASE WHEN ev.text IS NULL OR NOT regexp_matches(ev.text, '[^{_WS}]') THEN coalesce(ev.text, '')
             WHEN a.corrected <> a.last_word THEN array_to_string(list_concat({_pieces('ev.text')}[1:-2], [a.corrected]), ' ')
             ELSE ev.text END AS corrected_text,
        ev.text IS NULL OR NOT regexp_matches(ev.text, '[^{_WS}]') AS blank
      FROM ev LEFT JOIN a ON a.event_id = ev.event_id),
s AS ({_suggest("(SELECT event_id, corrected_text AS text FROM c WHERE NOT blank)")})
SELECT c.event_id, c.typed, c.corrected_text,
       coalesce(s.words[1], '') AS s1, coalesce(s.words[2], '') AS s2, coalesce(s.words[3], '') AS s3
FROM c LEFT JOIN s ON s.event_id = c.event_id
"""

ACCEPT_SUGGESTION_SQL = f"""
WITH r AS ({_CORRECTED_NGRAM})
SELECT event_id, CAST(slot AS INTEGER) AS slot, coalesce(typed, '') || ' ' || split_part(s, ' (', 1) AS new_text FROM (
  SELECT event_id, typed, 1 AS slot, s1 AS s FROM r UNION ALL
  SELECT event_id, typed, 2, s2 FROM r UNION ALL SELECT event_id, typed, 3, s3 FROM r) WHERE s <> ''
"""

# The n-gram rows of the whole suggestion job (the neural slots are not fixed).
CORRECT_AND_SUGGEST_NGRAM_SQL = f"SELECT event_id, corrected_text, s1, s2, s3 FROM ({_CORRECTED_NGRAM})"

TRAINING_SEQUENCES_SQL = f"""
WITH v AS ({VOCABULARY_INDEX_SQL}),
t AS (SELECT row_number() OVER (ORDER BY sentence_id, pos) - 1 AS g, word_id AS id
      FROM ({CORPUS_TOKENS_SQL}) c JOIN v ON v.word = c.token),
w AS (SELECT g, id, list(id) OVER (ORDER BY g ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS ctx FROM t)
SELECT g - 5 AS seq_no, CAST(ctx AS INTEGER[]) AS context_ids, CAST(id AS INTEGER) AS next_id FROM w WHERE g >= 5
"""

NGRAM_VOCABULARY_SQL = f"""
SELECT DISTINCT token AS word FROM ({CORPUS_TOKENS_SQL})
UNION SELECT '<s>' UNION SELECT '</s>'
"""
