"""Secret scan: forms of assignment, harmless names, plain patterns on odd texts, and time on long ones. All credentials are made up."""

import re
import time

import pytest

from tests.llm.conftest import prose
from tillstream.llm import secrets

VALUE = "Zx8Qm2Lp7Rt4Vw9Kb3Ny"


@pytest.mark.parametrize("code", [
    f'password: str = "{VALUE}"',
    f'var apiKey string = "{VALUE}"',
    f'const password: string = "{VALUE}";',
    f'let auth: Option<String> = "{VALUE}"',
    f'os.environ["DB_PASSWORD"] = "{VALUE}"',
    f"settings['token'] = '{VALUE}'",
    f"<password>{VALUE}</password>",
    f'dbpassword := "{VALUE}"',
    f'k = "{VALUE}"\nsigningKey = k',
])
def test_assignments_are_read_in_many_forms(code):
    start = code.index(VALUE)
    assert any(a <= start and start + len(VALUE) <= b for a, b, _ in secrets.find_secrets(code))
    assert VALUE not in secrets.mask(code, secrets.find_secrets(code))


@pytest.mark.parametrize("text", ['monkey = "Banana-Split-2024"', "Author: Wolfgang-Amadeus-1756", 'keyboard = "Model-M-1985-US"', "the key: value pairs", 'password = "changeme"[0]'])
def test_ordinary_names_are_left_alone(text):
    assert not [span for span in secrets.find_secrets(text) if span[2] == "literal"]


def test_fixed_forms_equal_plain_patterns(frame, odd_rows):
    parts = ["password=abc", "TOKEN : 'a1b2c3d4'", "api_key: Zz9", 'secret"="x/y+z=_.-9"', "AKIA" + "A1" * 9, "AKIAB", "0a" * 12, "0a" * 11 + "g", "ſecret=abcdefgh", "apikey\t=abcdefgh"]
    rows = [*odd_rows, *((100 + i, f"{a} {b}\né{a}") for i, (a, b) in enumerate(zip(parts, parts[3:] + parts)))]
    found = {row.doc_id: row for row in secrets.secret_spans(frame(rows)).collect()}
    for doc_id, text in rows:
        text = text or ""
        assign = [m for m in re.finditer(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        access = [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        digits = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        row = found[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == (len(assign), len(access), len(digits))
        spans = {f"{kind}:{m.start()}:{m.end()}" for kind, own in (("assign", assign), ("access", access), ("hex", digits)) for m in own}
        assert spans == {span for span in row.spans.split(",") if span and not span.startswith("literal")}
    assert secrets.secret_spans(frame([])).count() == 0


def test_time_grows_with_the_text():
    def seconds(n):
        text = " ".join(f'password = "pw{i}x{i * 7919 % 9973}" token{i} = "{prose(i % 50, 1)}Q{i}z9K"' for i in range(n))
        start = time.process_time()
        assert len(secrets.find_secrets(text)) >= n
        return time.process_time() - start

    seconds(200)
    assert seconds(16_000) < 8 * seconds(4_000)
