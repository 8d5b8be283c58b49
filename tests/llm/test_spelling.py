import random
import re
from collections import Counter

from shopstream.llm import spelling
from tests.llm.texts import documents, odd_documents


def one_edit(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_forms(counts):
    """Forms by comparing every word with every other."""
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        usual = near[0] if near and -near[0][0] >= 10 * n else (None, None)
        rows[word] = [usual[1], word, n, len(near), usual[0] and -usual[0]]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


def edited(rng, word, letters):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                       word[:at] + rng.choice(letters) + word[at + 1:]])


def test_forms_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    letters = "abeßéÿ×"
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "baaaaaaa"}
    while len(words) < 900:
        word = rng.choice(sorted(words)) if rng.random() < 0.8 else "".join(rng.choices(letters, k=rng.randint(7, 12)))
        word = edited(rng, word, letters)
        if len(word) >= 7:
            words.add(word)
    counts = {word: rng.choice([2, 3, 25, 26, 270, 2700, 30_000]) for word in sorted(words)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(frame).collect()}
    want = plain_forms(counts)
    assert found == want
    assert sum(root != form is not None for form, root, *_ in want.values()) > 5  # chains of forms


def test_words_of_texts_are_counted(spark):
    rows = odd_documents(random.Random(4)) + [(20, "Straßenbahn STRASSENBAHN ÉCOLIERS écoliers"), (21, "écoliers x" * 3)]
    counts = Counter()
    for _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    want = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    docs = documents(spark, rows, "word string, n bigint")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == want
    found = {r.word: r.n for r in spelling.spelling_variants(docs).collect()}
    assert found == want


def test_no_documents(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
