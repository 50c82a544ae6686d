"""Reply trees against paths walked one by one. All chat turns here are made up for the test."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tagstream.llm.reply_trees import as_replies, best_paths, formatted, learned_text, turns

SCHEMA = "tree long, node long, parent long, role string, text string, score double, leaf string, rank int"


def test_best_paths_equal_walked_ones(spark):
    rng = random.Random(8)
    rows = []
    for tree in [*range(20), None]:
        for node in range(1, rng.randint(2, 40)):
            parent = rng.choice([None, 999]) if node == 1 or rng.random() < 0.05 else rng.randint(max(1, node - 3), node - 1)
            rows.append((tree, node, parent, "user", f"t{tree}n{node}", rng.choice([None, 0.5, 1.0, 2.0]), "x", 1))
    rows += [(50, 1, 2, "user", "circle", 1.0, "x", 1), (50, 2, 1, "user", "circle", 1.0, "x", 1), (50, 3, 2, "user", "on it", 1.0, "x", 1), (51, None, None, "user", "no node", 1.0, "x", 1)]
    by_tree, want = defaultdict(dict), set()
    for row in rows[:-4]:
        by_tree[row[0]][row[1]] = row
    for tree, nodes in by_tree.items():
        found = []
        for leaf in nodes.keys() - {r[2] for r in nodes.values()}:
            path = [leaf]
            while nodes[path[-1]][2] in nodes:
                path.append(nodes[path[-1]][2])
            found.append((-sum(nodes[n][5] or 0 for n in path) / len(path), leaf, path[::-1]))
        for rank, (_, leaf, path) in enumerate(sorted(found)[:2], 1):
            want |= {(tree, leaf, rank, place, "user", nodes[n][4]) for place, n in enumerate(path)}
    out = best_paths(spark.createDataFrame(rows + rows[:5], SCHEMA), branches=2).collect()
    assert len(out) == len(want) and set(map(tuple, out)) == want


def test_control_strings_are_read_back(spark):
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_start|>", "\\", "<", "[", "\n", "é🙂", "<<SYS>>", "<\\/s>", "ok", " "]
    rng = random.Random(1)
    talks = {i: [(rng.choice(["user", "assistant", "tool\nrole", "<|im_end|>"]), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for _ in range(rng.randint(1, 9))] for i in range(150)}
    rows = [(i, t, role, text, "x") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    out = formatted(best_paths(as_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string"))))
    out = out.select("tree", "formatted", turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    assert {r.tree: [tuple(t) for t in r.turns] for r in out} == talks
    assert {r.tree: r.learned for r in out} == {i: "".join(text for role, text in talk if role == "assistant") for i, talk in talks.items()}
    for r in out:
        assert r.formatted.count("<|im_start|>") == len(talks[r.tree]) and "</s>" not in r.formatted and "[/INST]" not in r.formatted


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None, None), (1, 0, "assistant", "b"), (1, 0, "assistant", "b")], "conv_id long, turn int, role string, text string")
    out = formatted(best_paths(as_replies(rows))).select(turns(F.col("formatted")).alias("turns")).collect()
    assert [[tuple(t) for t in r.turns] for r in out] == [[("", ""), ("assistant", "b"), ("assistant", "b")]]
    assert formatted(best_paths(as_replies(rows.limit(0)))).collect() == []
