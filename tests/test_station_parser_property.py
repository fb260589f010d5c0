"""The fixed-width station parser against a plain-Python statement of the layout, on random lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wxlake.schemas import STATION_LAYOUT
from wxlake.sources.stations import parse_station_lines

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def expected(line: str):
    if line.strip(WHITE_SPACE) == "":
        return None
    return tuple(line[pos - 1:pos - 1 + length].strip(WHITE_SPACE) for _, pos, length in STATION_LAYOUT)


char = st.sampled_from(list("AZVM019 .-,") + ["\t", "\r", "\xa0", "\u00c9", "\u00d8", "\u3000"])
line = st.builds(
    lambda body, cut: body[:cut],
    st.text(alphabet=char, min_size=0, max_size=100), st.integers(min_value=0, max_value=100),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=50, max_size=200))
def test_station_parser_matches_layout(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no long, line string")
    got = sorted((tuple(r)[1:] for r in parse_station_lines(df, keep=["line_no"]).collect()), key=repr)
    want = sorted((e for e in map(expected, lines) if e is not None), key=repr)
    assert got == want
