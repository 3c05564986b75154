"""DuckDB statements stating what the image jobs return, for tests."""

# Java's Unicode white space plus the ASCII information separators, as an RE2 class.
_SPACE = r"[\t\n\x0B\f\r\x1c-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CLASS_LABEL_LIST_SQL = f"""
SELECT CAST(class_id AS INTEGER) AS class_id,
       regexp_replace(regexp_replace(label, '^{_SPACE}+', ''), '{_SPACE}+$', '') AS label
FROM class_labels
"""
