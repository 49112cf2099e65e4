import re

from tidewright.llm.personal import find_personal_data, redact

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up personal data for the test.
TEXTS = [
    None, "", "mail a.b@c.de or x@y.z_q@r.st, no@host", "🙂 1.2.3.4 and 256.1.1.1 and 1.2.3.4.5.6.7.8 001.002.003.255",
    "card 4323963051792647, 4323 9630 5179 2647 4323-9630-5179-2648 12345678901234567890123", "+1 (882) 555-9672 +12 +1..2 +123456789012345678 +49-30-1234567-",
    "4" * 5000, "a" * 5000 + "@b.c", "x@y.z" * 500, "1.1.1.1" * 300, "é@b.c +1 (502) 555-3200@x.yz", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0",
    "card 4 3 2 3 9 6 3 0 5 1 7 9 2 6 4 7", "4-3-2-3-9-6-3-0-5-1-7-9-2-6-4-7", "4 3-2 3-9 6-3 0-5 1-7 9-2 6-4 8",
]


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def brute(text):
    out = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((m.start(), order, m.end(), kind))
    return sorted(out)


def test_base_kinds_match_plain_regular_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        got = [(s.start, s.kind_order, s.end, s.kind) for s in r.spans if s.kind in BASE]
        assert got == brute(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_weak_patterns_need_checksum_or_context(spark):
    # Made-up numbers for the test.
    texts = ["account DE89 3704 0044 0532 0130 00.", "DE88 3704 0044 0532 0130 00", "GB82WEST12345698765432", "please call 212-555-0142", "part 212-555-0142"]
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), into="text2")
    assert [[s.kind for s in r.text2] for r in found.collect()] == [["iban"], [], ["iban"], ["local_phone"], []]


def test_local_phones_with_dots_need_no_hyphen(spark):
    # Made-up numbers for the test.
    texts = ["please call 212.555.0142", "phone (212) 555.0142", "part 212.555.0142"]
    found = redact(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    assert [r.text for r in found] == ["please call [LOCAL_PHONE]", "phone [LOCAL_PHONE]", "part 212.555.0142"]


def test_redaction(spark):
    # Made-up personal data for the test.
    rows = [(1, "to a@b.cd, 1.2.3.4!", "k"), (2, "clean 🙂", "k"), (3, None, "k"), (4, "é a@b.cd", "k")]
    got = redact(spark.createDataFrame(rows, "id int, text string, spans string")).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "to [EMAIL], [IP]!", "k"), (2, "clean 🙂", "k"), (3, None, "k"), (4, "é [EMAIL]", "k")]
