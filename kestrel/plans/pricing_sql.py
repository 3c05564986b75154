"""DuckDB statements stating what the vehicle jobs return, for tests.

They read the input tables as views of the same names.  Jobs whose result
depends on fitted coefficients are checked against NumPy instead.
"""

from kestrel.functions.numbers import unicode_digit_map

_SRC, _DST = unicode_digit_map()

# Java's Unicode white space plus the ASCII information separators, as an RE2 class.
_SPACE = r"[\t\n\x0B\f\r\x1c-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FORM_NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

USED_CARS_SQL = """
SELECT * FROM used_cars
WHERE selling_price IS NOT NULL AND NOT isnan(selling_price) AND year IS NOT NULL
  AND present_price IS NOT NULL AND NOT isnan(present_price) AND kms_driven IS NOT NULL AND owner IS NOT NULL
"""

VEHICLE_FEATURE_SCHEMA_SQL = f"""
WITH used AS ({USED_CARS_SQL}),
levels AS (
  SELECT DISTINCT 1 AS col_no, 'fuel_type' AS source_column, fuel_type AS level FROM used WHERE fuel_type IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'seller_type', seller_type FROM used WHERE seller_type IS NOT NULL
  UNION ALL SELECT DISTINCT 3, 'transmission', transmission FROM used WHERE transmission IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY col_no ORDER BY level) AS r FROM levels)
SELECT CAST(position AS INTEGER) AS position, feature, source_column, level FROM (
  SELECT 1 AS position, 'year' AS feature, 'year' AS source_column, CAST(NULL AS VARCHAR) AS level
  UNION ALL SELECT 2, 'present_price', 'present_price', NULL
  UNION ALL SELECT 3, 'kms_driven', 'kms_driven', NULL
  UNION ALL SELECT 4, 'owner', 'owner', NULL
  UNION ALL
  SELECT 4 + row_number() OVER (ORDER BY col_no, level), source_column || '_' || level, source_column, level
  FROM ranked WHERE r > 1
)
"""

VEHICLE_FEATURE_ENCODING_SQL = f"""
WITH used AS ({USED_CARS_SQL}), schema AS ({VEHICLE_FEATURE_SCHEMA_SQL})
SELECT u.car_id, s.position, s.feature,
  CASE s.source_column
    WHEN 'year' THEN CAST(u.year AS DOUBLE)
    WHEN 'present_price' THEN u.present_price
    WHEN 'kms_driven' THEN CAST(u.kms_driven AS DOUBLE)
    WHEN 'owner' THEN CAST(u.owner AS DOUBLE)
    WHEN 'fuel_type' THEN CASE WHEN u.fuel_type = s.level THEN 1.0 ELSE 0.0 END
    WHEN 'seller_type' THEN CASE WHEN u.seller_type = s.level THEN 1.0 ELSE 0.0 END
    WHEN 'transmission' THEN CASE WHEN u.transmission = s.level THEN 1.0 ELSE 0.0 END
  END AS value
FROM used u, schema s
"""

_FIELDS = ("year", "present_price", "kms_driven", "owner")
_CELLS = " UNION ALL ".join(f"SELECT request_id, '{f}' AS field, {f} AS raw FROM r" for f in _FIELDS)

QUARANTINED_PRICE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM price_requests),
cells AS ({_CELLS}),
judged AS (
  SELECT request_id, field, raw,
    regexp_replace(regexp_replace(translate(raw, '{_SRC}', '{_DST}'), '^{_SPACE}+', ''), '{_SPACE}+$', '') AS t
  FROM cells
)
SELECT request_id, field,
  CASE WHEN raw IS NULL THEN 'absent' WHEN NOT regexp_matches(raw, '[^\\t\\n\\x0B\\f\\r\\x1c-\\x20\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]') THEN 'empty'
       ELSE 'malformed' END AS reason
FROM judged
WHERE raw IS NULL OR NOT regexp_full_match(t, '{_NUMBER}') OR coalesce(isinf(try_cast(t AS DOUBLE)), true)
"""

_NUM = "CASE WHEN regexp_full_match({c}, '{p}') THEN try_cast({c} AS DECIMAL(38,18)) END AS {c}"

VALIDATE_PRICE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM price_requests),
n AS (
  SELECT request_id, {", ".join(_NUM.format(c=c, p=_FORM_NUMBER) for c in _FIELDS)},
         fuel_type, seller_type, transmission
  FROM r
),
f AS (
  SELECT request_id, list_filter([
    CASE WHEN NOT coalesce(year = floor(year) AND year BETWEEN 1990 AND 2025, false) THEN 'year' END,
    CASE WHEN NOT coalesce(present_price * 100 = floor(present_price * 100), false) THEN 'present_price' END,
    CASE WHEN NOT coalesce(kms_driven = floor(kms_driven), false) THEN 'kms_driven' END,
    CASE WHEN NOT coalesce(owner = floor(owner) AND owner BETWEEN 0 AND 3, false) THEN 'owner' END,
    CASE WHEN NOT coalesce(fuel_type IN ('Petrol', 'Diesel', 'CNG'), false) THEN 'fuel_type' END,
    CASE WHEN NOT coalesce(seller_type IN ('Dealer', 'Individual'), false) THEN 'seller_type' END,
    CASE WHEN NOT coalesce(transmission IN ('Manual', 'Automatic'), false) THEN 'transmission' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM n
)
SELECT request_id, len(failed) = 0 AS valid, failed FROM f
"""

VEHICLE_TRAIN_TEST_SPLIT_SQL = f"""
WITH used AS ({USED_CARS_SQL})
SELECT car_id,
       row_number() OVER (ORDER BY md5('42:' || CAST(car_id AS VARCHAR)), car_id)
         <= ceil(count(*) OVER () * 0.2) AS is_test
FROM used
"""
