import re
from collections import Counter

from wardflow.llm import quality_rules


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


# Made-up texts: repeats that touch, odd white space, letters beyond ASCII, and nothing at all.
TEXTS = [
    None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\ty\x0bz x y z\x85q", "line\nline\n \n \nline ", "é𝄞 ## *|<>&%$",
    "the cat and the dog " * 40, " ".join(f"the word{i} of" for i in range(40)), "a b c d " + "q r s " * 3 + "b c d",
    " ".join(str(i % 977) for i in range(20_000)),
]


def test_figures_match_a_plain_count(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no key", "extra"), (3, "a", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = quality_rules.apply_rules(quality_rules.figures(docs)).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    have = sorted(str((r["doc_id"], *(r[c] for c in columns))) for r in got)
    assert have == sorted(str((i, *by_hand(t))) for i, t, _ in rows)
    assert not any(r["kept"] for r in got if r["base_failed"])
    assert quality_rules.apply_rules(quality_rules.figures(docs.limit(0))).count() == 0


def test_rules_part_good_from_bad_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality_rules.quality_rule_report(spark, folder).join(labels, "doc_id").where("NOT base_failed").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.97
    assert judged[judged.quality == 0].kept.mean() < 0.3
