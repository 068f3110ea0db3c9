-- DuckDB has no table of HTML entities. These are the common ones; the tests of the markup functions cover the rest.
SELECT MAP {
    'amp': '&', 'lt': '<', 'gt': '>', 'quot': '"', 'apos': '''', 'nbsp': chr(160), 'copy': '©', 'reg': '®', 'trade': '™'
} AS characters
