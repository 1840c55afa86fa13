"""Small edge-case tables. All names and malformed records are synthetic."""

from datetime import datetime

MAX_LONG = 2**63 - 1
MIN_LONG = -(2**63)

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
FULLWIDTH_CHAR = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
NON_BMP_CHAR = "\N{DESERET SMALL LETTER YEE}"

_STAFF = [
    (1, "Ada", 25, "Clerk", "Sales", 9000),
    (2, "Ben", 25, "Clerk", "Sales", 9000),
    (3, "Cy\tDunn\r\n", 28, "Fitter", "Sales", 5000),
    (4, "", None, "Fitter", "Sales", None),
    (5, None, 999, "Packer", "Sales", None),
    (6, "Dee", 16, "Packer", "Sales", 5000),
    (7, "Eli", 100, "clerk", "sales", -1),
    (8, "Fay", -1, "Clerk ", "Sales ", 0),
    (9, NON_BMP_CHAR * 21, 0, "", "", 9_999_999_999),
    (10, "x" * 20, 29, "", "", 1),
    (11, "Gus", 40, None, None, 70_000),
    (12, "Hal", 41, None, None, 70_001),
    (13, "Ida", None, None, None, None),
    (14, "Jo", None, "Clerk", "Unpaid", None),
    (15, "Kit", None, "Fitter", "Unpaid", None),
    (16, "Lou", 35, "Chief", "Huge", MAX_LONG),
    (17, "Max", 45, "Chief", "Huge", MAX_LONG),
    (18, "Ned", 38, "Chief", "Huge", MAX_LONG),
    (19, "Oz", 38, "Cook", "Café", 300),
    (20, "Pam", 38, "Cook", "Cafe\N{COMBINING ACUTE ACCENT}", 400),
    (-21, "Quin", 38, "Cook", "Café", None),
    (22, "Rae", 50, "Debtor", "Debts", -3),
    (23, "Rae", 50, "Debtor", "Debts", -3),
    (2**40, "Sam", 999, "Debtor", "Debts", -2),
]

_PERSONS = [
    ("Ada", "", "Low", "1991-04-01", "F", 3000),
    ("Ada", "", "Low", "1991-04-01", "F", 3000),
    ("Ada", None, "Low", "1991-04-01", "F", 3000),
    ("Bea", " ", "Moss", "2000-02-29", "F", 3500),
    ("Cal", "\t\r\n\N{NO-BREAK SPACE}", "Nye", "1900-02-29", "M", 3501),
    ("Dov", "\N{EM SPACE}", "12.5", "1985-06-07\n", "M", 9000),
    (None, "1e3", "+7", "1985-06-07", "M", 9000),
    ("Eve", " 12", "-3", "1970-01-01", "M", 4000),
    (FULLWIDTH_CHAR, "NaN", "5.", "0000-01-01", "f", -1),
    (NON_BMP_CHAR, "-", ".5", "9999-12-31", "M ", 0),
    ("Flo", "", "", "0001-01-01", "", None),
    ("Gil", "", "Orr", "19850607", "X", 100),
    ("Hy", "", "Orr", "1985-6-7", FULLWIDTH_CHAR, 100),
    ("Ike", "", "Orr", "\N{FULLWIDTH DIGIT ONE}985-06-07", NON_BMP_CHAR, 100),
    ("Jan", "", "Orr", "2019-12-31", None, 100),
    ("Kay", "", "Orr", "1582-10-10", None, 100),
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
]

_PRODUCTS = [
    *[("Lamp", 100)] * 3,
    ("lamp", 101),
    ("", 101),
    (None, 101),
    (FULLWIDTH_CHAR, 150),
    (NON_BMP_CHAR, 150),
    ("Pump", 0),
    ("Pump", -1),
    ("Pump", None),
    (None, None),
]

_NUMBERS = [
    (number,)
    for number in (
        0,
        0,
        -3,
        46_340,
        -46_341,
        50_000,
        3_037_000_499,
        -3_037_000_500,
        None,
    )
    + (2**53 + 1, MAX_LONG, MIN_LONG)
]

_LANGUAGES = [(None, 2000), (None, 2001), (None, 2001), (None, None), (None, 20011)]

_PEOPLE = [
    '{"name":"Ada","age":30}',
    ' { "age" : "-1" , "name" : " B\\u00e9a\\t\\ud801\\udc37" } \t',
    '{"name":"","age":30.0,"score":1}',
    '{"name":null,"age":"unknown","score":1e2}',
    "{}",
    '{"contact":{"name":"Nested","age":5},"tags":["a"],"nickname":null}',
    '{"Name":"Case","AGE":3,"active":true}',
    '{"name":"Big","age":9223372036854775808,"active":"true"}',
    '{"name":"Colon:","age":"+5","tags":[],"note":"{\\"a\\":\\"b\\"}"}',
    "",
    " \t ",
    '{"name":"Cut","age":4',
    '{name:"Bare"}',
    "{'name':'Single'}",
    '{"name":"Tail","age":1} tail',
    '{"name":"One"}{"name":"Two"}',
    '[{"name":"Listed"}]',
    "null",
    "# end of chunk",
]

_PAYROLL = [
    (1, '{"name":"Ada","salary":9100}'),
    (1, '{"salary":"9200"}'),
    (1, '{"name":"Ada","salary":"withheld"}'),
    (2, '{"name":"Benjamin","salary":9000}'),
    (4, '{"name":null,"salary":-1}'),
    (0, '{"name":"","salary":0}'),
    (None, '{"name":"Nobody","salary":500}'),
    (77, '{"name":"New","salary":1000}'),
    (77, '{"salary":1100}'),
    (78, '{"name":"Half","salary":10.5}'),
    (79, '{"name":"Comma","salary":"1,000"}'),
    (80, '{"name":"Unsaid"}'),
    (81, '{"name":"Null","salary":null}'),
    (82, '{"name":"List","salary":[1]}'),
    (83, '{"name":"Cut","salary":12'),
    (84, "  "),
    (5, '{"name":"Named","salary":40}'),
    (85, "{}"),
    (86, '{"name":"Undated","salary":7}'),
]


def _delivery_metadata(line_index: int) -> tuple:
    """Return feed, file, export and receipt times. Line pairs share an export time near 1 March."""
    day = datetime(2025, 2, 27) if line_index < 8 else datetime(2025, 3, 8)
    exported_at = (
        None if line_index == 18 else day.replace(hour=23, minute=line_index // 2)
    )
    received_at = day.replace(day=day.day + 1, hour=23, minute=line_index % 7)
    return (
        ["a", "A", None][line_index % 3],
        f"file-{line_index // 3}",
        exported_at,
        received_at,
    )


def _with_duplicates(rows: list) -> list:
    return rows + rows[::3]


def _check_log_row(run_id, app, check_name, passed, error, second) -> tuple:
    return (
        run_id,
        app,
        check_name,
        passed,
        error,
        datetime(2025, 3, 7 + run_id, 23, 59, second),
    )


_CHECK_LOG = [
    _check_log_row(1, "Load", "rows", False, "boom", 1),
    _check_log_row(1, "Load", "rows", True, None, 2),
    _check_log_row(1, "Load", "Rows", True, "warning only", 2),
    _check_log_row(1, "Load", None, True, None, 3),
    _check_log_row(2, "Load", "rows", True, None, 1),
    _check_log_row(2, "Load", "rows", False, "", 1),
    _check_log_row(2, "Load", "keys", None, "lost", 5),
    _check_log_row(3, None, None, True, None, 1),
    _check_log_row(3, None, None, None, None, 59),
    _check_log_row(3, None, "keys", True, None, 0),
]

EDGE_CASE_ROWS = {
    "staff": _STAFF,
    "persons": _PERSONS,
    "products": _PRODUCTS,
    "numbers": _NUMBERS,
    "languages": _LANGUAGES,
    "people_lines": _with_duplicates(
        [(i, *_delivery_metadata(i), line) for i, line in enumerate(_PEOPLE)]
    ),
    "employee_lines": _with_duplicates(
        [
            (i, staff_id, *_delivery_metadata(i), line)
            for i, (staff_id, line) in enumerate(_PAYROLL)
        ]
    ),
    "check_log": _with_duplicates(_CHECK_LOG),
}
