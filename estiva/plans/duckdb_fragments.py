"""DuckDB SQL fragments shared by the ``duckdb_sql`` modules.

They deliberately reimplement the parsing rules and import nothing from the Spark code, so that a
bug in either implementation shows up as a mismatch in the tests.
"""

# Strings that represent a missing value.
NULL_TOKENS = """('', 'NULL', 'null', 'None', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a',
    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

LATEST_REPLIES = """(
    SELECT * FROM http_replies
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, reply_id DESC) = 1)"""

LYRICS_URL = """('https://lyrics.example/v1/' || url_encode(coalesce(banda, ''))
    || '/' || url_encode(coalesce(musica, '')))"""

WEATHER_URL = "('https://weather.example/' || replace(url_encode(loja), '%20', '+'))"

OUTCOME = """CASE WHEN status_code IS NULL THEN 'transport_error'
    WHEN status_code = 200 THEN 'ok' ELSE 'http_error' END"""

BODY_OBJECT = (
    "if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL)"
)


def nullify_tokens(expr: str) -> str:
    """Return SQL that replaces null tokens with null."""
    return f"CASE WHEN {expr} NOT IN {NULL_TOKENS} THEN {expr} END"


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that parses a string as a number, yielding null if it is invalid."""
    pattern = r" *[+-]?[0-9]{1,15}(\.[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN trim({expr})::{sql_type} END"


def parse_timestamp_sql(
    expr: str, slash_format: str = "%d/%m/%Y", time_sep: str = " +"
) -> str:
    """Return SQL that parses a year-first or slash date with an optional time (null if invalid)."""
    pattern = (
        rf"(\d{{4}}-\d\d?-\d\d?|\d\d?/\d\d?/\d{{4}})(({time_sep})\d\d?:\d\d?:\d\d?)?"
    )
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%Y-%m-%d", slash_format)
        for time_fmt in ("", " %H:%M:%S")
    ]
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT contains({expr}, '0000')
        THEN try_strptime(regexp_replace({expr}, '{time_sep}', ' '), {formats}) END"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def json_member(document: str, key: str) -> str:
    """Return SQL that extracts a JSON object member, using the last value for duplicate keys."""
    return f"(SELECT arg_max(m.value, m.id) FROM json_each({document}) m WHERE m.key = '{key}')"


def json_string(value: str) -> str:
    """Return SQL that extracts a JSON string, yielding null for other JSON types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_rate(value: str) -> str:
    """Return SQL that parses a JSON number or numeric string to six decimal places."""
    text = f"json_extract_string({value}, '$')"
    return f"""CASE WHEN json_type({value}) = 'VARCHAR' THEN {number(text, "DECIMAL(24,6)")}
        WHEN abs(TRY_CAST({text} AS DOUBLE)) < 1e15 THEN TRY_CAST({text} AS DECIMAL(24,6)) END"""


def single_byte_md5(expr: str) -> str:
    """Return SQL for the hex MD5 of a string encoded bytewise as Latin-1, or else Windows-1252."""
    cp1252_chars = bytes(range(0x80, 0xA0)).decode("cp1252", errors="replace")
    extra_chars = cp1252_chars.replace("\N{REPLACEMENT CHARACTER}", "")
    byte_value = f"CASE WHEN unicode(c) > 255 THEN 127 + strpos('{cp1252_chars}', c) ELSE unicode(c) END"
    hex_bytes = f"list_transform(regexp_extract_all({expr}, '(?s).'), lambda c: printf('%02x', {byte_value}))"
    encodable_pattern = rf"[\x00-\xff]*|[\x00-\x7f\xa0-\xff{extra_chars}]*"
    return f"""CASE WHEN regexp_full_match({expr}, '{encodable_pattern}')
        THEN md5(unhex(coalesce(array_to_string({hex_bytes}, ''), ''))) END"""


def format_guid(hex_digest: str) -> str:
    """Return SQL that formats a hex digest as a little-endian GUID."""
    layout = """h[7:8] || h[5:6] || h[3:4] || h[1:2] || '-' || h[11:12] || h[9:10] || '-'
        || h[15:16] || h[13:14] || '-' || h[17:20] || '-' || h[21:32]"""
    return f"list_transform([upper({hex_digest})], lambda h: {layout})[1]"


def surrogate_key_expr(expr: str) -> str:
    """Return SQL that computes the surrogate key of a string."""
    return format_guid(single_byte_md5(expr))
