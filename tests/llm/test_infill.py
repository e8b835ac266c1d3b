import hashlib
import random
import re

from pyspark.sql import functions as F

from clickmart.llm import infill
from tests.llm.rows import odd_texts, table

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_example(key, text):
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    form, made = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), made


def test_examples_equal_plain_slicing_and_are_undone(spark):
    rows = odd_texts() + [(k, f" é{k} \n<P{'>' * (k % 7 == 0)} ß x{k}\t" * (k % 5)) for k in range(100, 180)] + [(2**60 + k, "a b\nc ") for k in range(9)]
    made = infill.rearrange(table(spark, rows)).withColumn("back", infill.restored())
    found = [tuple(r) for r in made.collect()]
    wanted = [(i, *plain_example(i, t or ""), t or "") for i, t in rows]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_blocks_of_any_length_are_exchanged():
    draw = random.Random(3)
    for _ in range(200):
        text = bytes(draw.choice(b"ab <>PSM") for _ in range(draw.randrange(20)))
        if re.search(b"<[PSM]>", text):
            continue
        first, second = sorted(draw.choices(range(len(text) + 1), k=2))
        for form in ("psm", "spm"):
            assert infill.restore(bytes(infill.arrange(text, first, second, form)), form) == text


def test_share_and_empty_table(spark):
    docs = table(spark, [(k, "one two three") for k in range(400)])
    assert infill.rearrange(docs, share=100, suffix_first=0).where(F.col("form") != "psm").count() == 0
    assert infill.rearrange(table(spark, [])).withColumn("back", infill.restored()).count() == 0
