"""Synthetic test rows covering edge cases and malformed values absent from the sample tables."""

from datetime import datetime
from math import inf, nan

MAX_BIGINT = 2**63 - 1
EARLY = datetime(2022, 3, 13, 2, 30)
LATE = datetime(2024, 5, 1)
NUMBER_TEXTS = (
    *(
        "5.",
        "+.5",
        "-0",
        "-0.04",
        "0.05",
        "0.25",
        "1e2",
        "1E-2",
        "  7  ",
        "2147483647.9",
    ),
    *(
        "2147483648",
        "-2147483648.5",
        "1e400",
        "Infinity",
        "0x10",
        "1_0",
        "1e",
        ".",
        "-",
        " ",
    ),
    *("7\n", "\t7", "٣", "1 2", "9" * 400),
)
LOGIN_TEXTS = (
    *(
        "2024-03-10 02:30:00",
        "2023-11-05 01:30:00",
        "2024-06-10 11:24:30",
        "2024-06-10 11:24:31",
    ),
    *(
        "2024-05-11 11:24:30",
        "2024-05-11 11:24:31",
        "2023-12-13 11:54:30",
        "2024-02-29 00:00:00",
    ),
    *(
        "2024-06-01 00:00:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "1582-10-10 00:00:00",
    ),
    *(
        "2023-02-29 00:00:00",
        "2024-06-01",
        "2024-06-01T10:00:00",
        "2024-06-01 10:00:00.5",
    ),
    *(
        "2024-6-1 10:00:00",
        " 2024-06-01 10:00:00",
        "2024-06-01 10:00:00\n",
        "2024-06-01 24:00:00",
    ),
)


def make_feature_line(
    account_id="901", size="1-25", wallet="1.5", count="2", bucket="1", premium="1"
) -> str:
    """Build a CSV feature line with optional field overrides."""
    return f"{account_id},{premium},0,{size},0,{wallet},0,10.0,{count},3,4,5,6,7,8,{bucket}"


VALID_LINES = (
    make_feature_line(),
    make_feature_line('"902"', '"1-25"', '"2.5"', '""'),
    make_feature_line("903", '"a,b,""c"",d"'),
    make_feature_line("904", '""""'),
    make_feature_line("905", '","'),
    make_feature_line("906", '"two\nlines"'),
    make_feature_line("907", " padded "),
    make_feature_line("908", '""', "", "", "", ""),
    make_feature_line("-909", wallet="-7", count="-0003", bucket="7"),
    make_feature_line(str(MAX_BIGINT), premium="-2147483648"),
    make_feature_line("910", f'"{"long, " * 20_000}"'),
    make_feature_line("71", bucket="3"),
    make_feature_line(wallet="99.5"),
)
MALFORMED_LINES = {
    None: "empty_line",
    "": "empty_line",
    make_feature_line(size='a"b'): "stray_quote",
    make_feature_line(size='"a"b'): "stray_quote",
    make_feature_line(size=' "a"'): "stray_quote",
    make_feature_line(size='"open'): "stray_quote",
    make_feature_line(size="a,b"): "wrong_field_count",
    "901,1": "wrong_field_count",
    "," * 50_000: "wrong_field_count",
    make_feature_line(wallet="1e3"): "malformed_number",
    make_feature_line(wallet="NaN"): "malformed_number",
    make_feature_line(wallet=".5"): "malformed_number",
    make_feature_line(wallet="5."): "malformed_number",
    make_feature_line(count="2.0"): "malformed_number",
    make_feature_line(count="+2"): "malformed_number",
    make_feature_line(count=" 2"): "malformed_number",
    make_feature_line(count="٣"): "malformed_number",
    make_feature_line(bucket="1\n"): "malformed_number",
    make_feature_line(""): "no_account_id",
    make_feature_line('""'): "no_account_id",
    make_feature_line(str(MAX_BIGINT + 1)): "number_out_of_range",
    make_feature_line(premium="2147483648"): "number_out_of_range",
    make_feature_line(wallet="9" * 400): "number_out_of_range",
}
HEADER_LINES = ("account_id,is_premium", make_feature_line("account_id"))

UNIT_VECTOR = [1.0] + [0.0] * 31
INACTIVE_FEATURES = (0, 0, "1-25", 0, 0.0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 4)

EDGE_CASE_ROWS = {
    "accounts": [
        *(
            (100 + n, "1", 0, text, text, "", EARLY)
            for n, text in enumerate(NUMBER_TEXTS)
        ),
        (-5, "1", 0, "1", "2.0", 'a,"b"\r\n c\\', None),
        (MAX_BIGINT, "1", -5, None, "2.5", " ", LATE),
        (200, "1 ", -5),
        (201, "01", 0),
        (202, "1", 202),
        (203, "1", 204),
        (204, "1", 205),
        (205, "1", 203),
        (206, "1", 205),
        (207, "1", None),
        (208, "1", 207),
        (209, "1", 999),
        (210, "1", 200),
        *((300 + n, "1", 299 + n if n else -5) for n in range(40)),
    ],
    "wallets": [
        *((-n - 1, 100 + n, text, text) for n, text in enumerate(NUMBER_TEXTS)),
        *[(-100, MAX_BIGINT, "1", "0")] * 3,
        (-101, -5, "4", "0"),
        (-102, -5, "4", "1"),
        (-103, 0, "4", "1"),
        (-104, None, None, None),
    ],
    "subscriptions": [
        *((-n - 1, 100 + n, text, n % 2, LATE) for n, text in enumerate(NUMBER_TEXTS)),
        (-100, 0, "85", None),
        (-101, None, None, None),
    ],
    "logins": [
        *((-n - 1, 100 + n, text) for n, text in enumerate(LOGIN_TEXTS)),
        (-100, 0, None),
    ],
    "invitations": [
        *[(-1, MAX_BIGINT, "2", None, EARLY)] * 2,
        (-2, -5, "01", "0.0", datetime(2024, 4, 30, 23, 59, 59, 999_999)),
        (-3, 339, "1", "0", LATE),
        (-4, 0, "1", "0", None),
        (-5, 202, "1\n", "٣", EARLY),
    ],
    "kits": [(-1, MAX_BIGINT, LATE), (-2, 0, EARLY), (-3, 210, None), (-4, None, None)],
    "job_postings": [(-1, 300, LATE), (-2, 301, EARLY), (-3, 207, None)],
    "lookalike_requests": [
        *(
            (-n - 1, account_id)
            for n, account_id in enumerate((-5, MAX_BIGINT, 0, None, *range(70, 90)))
        ),
        (-1, -5),
    ],
    "saved_profiles": [
        (-1, 70, *[None] * 15),
        (-2, 71, 1, -3, "", 0, inf, 0, -inf, 0, 0, 0, 0, 0, 0, 0, 9),
        (
            -3,
            71,
            0,
            0,
            ' a,"b"\r\nc\r\\ ',
            -1,
            nan,
            7,
            1e-300,
            0,
            MAX_BIGINT,
            0,
            0,
            0,
            0,
            0,
            -1,
        ),
        *((-n, n, *INACTIVE_FEATURES) for n in range(72, 88)),
    ],
    "saved_embeddings": [
        (70, [1e-30] * 32),
        (71, [3e38] * 32),
        (72, [0.0, -0.0] * 16),
        (73, [None, *UNIT_VECTOR[:-1]]),
        (74, [nan, *UNIT_VECTOR[:-1]]),
        (75, [-inf, *UNIT_VECTOR[:-1]]),
        (76, [*UNIT_VECTOR, 0.0]),
        (77, []),
        (78, None),
        *((n, UNIT_VECTOR) for n in range(79, 87)),
        (87, [2 * x for x in UNIT_VECTOR]),
        (88, [-x for x in UNIT_VECTOR]),
    ],
    "profile_lines": [
        (-100 + n, text)
        for n, text in enumerate((*VALID_LINES, *MALFORMED_LINES, *HEADER_LINES))
    ],
}
