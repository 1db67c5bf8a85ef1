from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railpulse.functions import count_substring, fill_spaces_with_rarest

# Random texts drawn from a small alphabet with regex metacharacters, spaces
# and non-ASCII letters, so repeats, overlaps and ties are common.
ALPHABET = st.sampled_from(list("ab .*$?[]()+Жé") + ["\n"])
TEXTS = st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=40)
NEEDLES = st.text(ALPHABET, min_size=1, max_size=3)


def _fill(s: str) -> str:
    t = s.replace(" ", "")
    if not t:
        return s
    c = Counter(t)
    return s.replace(" ", min(c, key=lambda ch: (c[ch], t.index(ch))))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS, needle=NEEDLES)
def test_count_substring_equals_python_count(spark, texts, needle):
    df = spark.createDataFrame([(t, needle) for t in texts], "t string, n string")
    got = [r[0] for r in df.select(count_substring("t", "n")).collect()]
    assert got == [t.count(needle) for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_space_fill_equals_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(fill_spaces_with_rarest("s")).collect()]
    assert got == [_fill(t) for t in texts]
