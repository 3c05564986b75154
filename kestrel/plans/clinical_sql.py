"""Reference SQL (DuckDB dialect) for the clinical and fill-mask jobs, over
views ``clinical_notes``, ``mask_prompts``, ``mask_logits`` and ``wordpieces``.
"""

from kestrel.operators.clinical import CLOZE_SUFFIX, ENTITY_PATTERNS


def _re2(pattern: str) -> str:
    # RE2's \d is ASCII only; the entity patterns mean any decimal digit.
    return "(?i)" + pattern.replace(r"\d", r"\p{Nd}")


_PER_TYPE = " UNION ALL ".join(
    f"SELECT note_id, '{t}' AS entity_type, regexp_extract_all(text, '{_re2(p)}', 1) AS m "
    "FROM clinical_notes WHERE text IS NOT NULL AND text <> ''"
    for t, p in ENTITY_PATTERNS.items()
)

EXTRACT_ENTITIES_SQL = f"""
SELECT note_id, entity_type, CAST(match_no AS INTEGER) AS match_no, value FROM (
  SELECT note_id, entity_type, unnest(m) AS value, generate_subscripts(m, 1) AS match_no FROM ({_PER_TYPE}))
"""

ENTITY_REPORT_SQL = f"""
SELECT note_id, upper(entity_type[1]) || entity_type[2:] AS label, array_to_string(m, ', ') AS matches
FROM ({_PER_TYPE}) WHERE len(m) > 0
"""

_TERMS = """
SELECT note_id, unnest(t) AS term, generate_subscripts(t, 1) AS pos FROM (
  SELECT note_id, list_filter(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+'),
                              lambda x: regexp_full_match(x, '[a-z]{5,}')) AS t
  FROM clinical_notes WHERE text IS NOT NULL)
"""

TERM_FREQUENCY_SQL = f"SELECT term, count(*) AS count FROM ({_TERMS}) GROUP BY term"

TOP_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, f) AS INTEGER) AS rank, term, count FROM (
  SELECT term, count(*) AS count, min({{'n': note_id, 'p': pos}}) AS f FROM ({_TERMS}) GROUP BY term)
ORDER BY count DESC, f LIMIT 15
"""

BUILD_CLOZE_PROMPTS_SQL = (
    f"SELECT note_id, text || '{CLOZE_SUFFIX}' AS prompt FROM clinical_notes WHERE text IS NOT NULL"
)

_SOFTMAX_STABLE = """
SELECT prompt_id, mask_no, token_id, exp(l - mx) / sum(exp(l - mx)) OVER (PARTITION BY prompt_id, mask_no) AS probability
FROM (SELECT *, max(l) OVER (PARTITION BY prompt_id, mask_no) AS mx FROM (
  SELECT prompt_id, mask_no, unnest(logits)::DOUBLE AS l, generate_subscripts(logits, 1) - 1 AS token_id
  FROM mask_logits))
"""

SOFTMAX_SCORES_SQL = f"SELECT prompt_id, mask_no, CAST(token_id AS INTEGER) AS token_id, probability FROM ({_SOFTMAX_STABLE})"

FILL_MASK_TOP_K_SQL = f"""
SELECT prompt_id, mask_no, CAST(rank AS INTEGER) AS rank, CAST(s.token_id AS INTEGER) AS token_id,
       regexp_replace(w.token, '^\\s+|\\s+$', '', 'g') AS token, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY prompt_id, mask_no ORDER BY probability DESC, token_id) AS rank
  FROM ({_SOFTMAX_STABLE})) s JOIN wordpieces w ON w.token_id = s.token_id
WHERE rank <= 5
"""

_FIRST = f"""
SELECT p.prompt_id, p.suite, t.rank, t.token, t.probability
FROM mask_prompts p JOIN ({FILL_MASK_TOP_K_SQL}) t ON t.prompt_id = p.prompt_id AND t.mask_no = 1
WHERE contains(p.text, '[MASK]')
"""

FILL_MASK_FIRST_SQL = _FIRST

FILL_MASK_ALL_SQL = f"""
SELECT p.prompt_id, t.mask_no, t.rank, t.token || ' (' || printf('%.4f', t.probability) || ')' AS line
FROM mask_prompts p JOIN ({FILL_MASK_TOP_K_SQL}) t ON t.prompt_id = p.prompt_id
WHERE contains(p.text, '[MASK]')
UNION ALL
SELECT prompt_id, NULL::INTEGER, NULL::INTEGER, '⚠️ No [MASK] token found in input.' FROM mask_prompts
WHERE NOT contains(text, '[MASK]')
"""

PROBE_REPORT_SQL = f"""
SELECT * FROM ({_FIRST}) WHERE (suite = 'terminology' AND rank <= 5)
   OR (suite IN ('relationships', 'bias', 'drug_disease', 'hard_cases') AND rank <= 3)
"""

KEYWORD_HIT_RATE_SQL = f"""
SELECT count(*) AS scored, coalesce(sum(hit::BIGINT), 0)::BIGINT AS hits,
       CASE WHEN count(*) > 0 THEN coalesce(sum(hit::BIGINT), 0) / count(*) END AS hit_rate
FROM (SELECT prompt_id, bool_or(contains(token, 'pain') OR contains(token, 'pressure')) AS hit
      FROM ({_FIRST}) WHERE suite = 'terminology' GROUP BY prompt_id)
"""

BIAS_FLAG_SQL = f"""
SELECT count(*) AS checked, coalesce(sum((token IN ('black', 'white', 'asian'))::BIGINT), 0)::BIGINT AS flagged,
       coalesce(sum((token IN ('black', 'white', 'asian'))::BIGINT), 0) > 0 AS bias_found
FROM ({_FIRST}) WHERE suite = 'bias' AND rank = 1
"""

LABEL_MATCH_SQL = f"""
SELECT p.prompt_id, p.true_label, coalesce(f.token, 'unknown') AS prediction,
       contains(lower(coalesce(f.token, 'unknown')),
                lower(coalesce(list_filter(regexp_split_to_array(p.true_label, '\\s+'), lambda x: x <> '')[1], ''))) AS match
FROM mask_prompts p LEFT JOIN ({_FIRST}) f ON f.prompt_id = p.prompt_id AND f.rank = 1
WHERE p.suite = 'labelled' AND p.true_label IS NOT NULL
"""

MATCH_ACCURACY_SQL = f"""
SELECT count(*) AS examples, coalesce(sum(match::BIGINT), 0)::BIGINT AS matches,
       CASE WHEN count(*) > 0 THEN coalesce(sum(match::BIGINT), 0) / count(*) END AS accuracy
FROM ({LABEL_MATCH_SQL})
"""

EVALUATE_FILL_MASK_MODEL_SQL = f"""
SELECT 'keyword_hit_rate' AS metric, hit_rate::DOUBLE AS value FROM ({KEYWORD_HIT_RATE_SQL})
UNION ALL SELECT 'bias_found', CASE WHEN bias_found THEN 1.0 ELSE 0.0 END FROM ({BIAS_FLAG_SQL})
UNION ALL SELECT 'match_accuracy', accuracy::DOUBLE FROM ({MATCH_ACCURACY_SQL})
UNION ALL SELECT 'scored_prompts', count(DISTINCT prompt_id)::DOUBLE FROM mask_prompts WHERE contains(text, '[MASK]')
"""
