"""Repairs of small conversations, compared with trying all edits.  All turns are made up for the test."""

import hashlib
import os
import random
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from changelake.llm import conversation_repair
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string, held int, fault string"
EMPTY = hashlib.sha256().hexdigest()


def repaired(spark, rows, **kwargs):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns, **kwargs).collect()}


def test_random_conversations(spark):
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", "Well. \t"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    rows = [
        (key, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice([*texts, f"Answer {i}."]))
        for key in range(300) for i in range(draw.randrange(1, 12))
    ]
    found = repaired(spark, rows)
    for key in {r[0] for r in rows}:
        assert found[key] == plain.conversation([r[1:] for r in rows if r[0] == key]), key


def test_long_conversations_stay_whole(spark):
    turns = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    del turns[2001]
    gaps, *faults, illegal, cost, audit, _ = repaired(spark, turns)[7]
    assert (gaps, faults, illegal, cost, len(audit)) == (1, [0, 0, 0], 1, 2, 4999)
    assert audit.count("D") == 1 and audit.count("K") == 4998


def test_defined_results(spark):
    rows = [(1, None, None, None), (2, 0, "user", "Hi."), (2, 1, "assistant", "Hello."), (None, 0, "system", "Be kind."), (3, 4, "user", "Lost.")]
    found = repaired(spark, rows, present=F.col("conv_id").isNull() | (F.col("conv_id") < 3))
    assert found[1] == (0, 1, 0, 0, 0, 2, "D", EMPTY)
    assert found[2] == (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest())
    assert found[None] == (0, 0, 0, 0, 0, 2, "D", EMPTY)
    assert found[3] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    assert repaired(spark, []) == {}


def test_workers_do_not_need_the_package(tmp_path):
    """Tasks get the code with the job: only the session's own process can import it here."""
    script = (
        f"import sys; sys.path.insert(0, {str(Path(conversation_repair.__file__).parents[2])!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from changelake.llm.conversation_repair import repair_conversations\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "turns = spark.createDataFrame([(1, 1, 'user', 'Hi.'), (1, 2, 'assistant', 'Hello.')], 'conv_id long, turn long, role string, text string')\n"
        "print(repair_conversations(turns).first().audit)\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.split()[-1] == "KK"
