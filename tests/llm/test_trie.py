"""The conversation trie against a plain version, over stretches of a few conversations each."""

import hashlib
import random
from collections import defaultdict

from fleetspark.llm import prefix_trie as trie
from fleetspark.llm.prefix_trie import RadixNode, conversation_turns, prefix_trie


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as prefix_trie returns them."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found, sums = set(), {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves = sum(sums[c][0] for c in children[node]) or 1
        sums[node] = leaves, own + sum(sums[c][1] for c in children[node])
        ends = ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                   len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def _found(spark, rows):
    extra = ", key string, node string, id string, chars string"
    frame = spark.createDataFrame([(*r, "k", "n", "i", "c") for r in rows], "conv_id long, turn long, role string, text string" + extra)
    return [tuple(r) for r in prefix_trie(conversation_turns(frame)).collect()]


def test_prefix_trie(spark, monkeypatch):
    # Invented chat turns, made up for this test.
    rnd = random.Random(1)
    turns = [(rnd.choice(["user", "assistant", ""]), "x" * rnd.randrange(5) + rnd.choice("abé😀")) for _ in range(6)]
    chats = {}
    for i in range(400):
        chats[i * 3] = [rnd.choice(turns[:2 + d]) for d in range(rnd.choice([1, 2, 3, 5, 8]))]
    for i in range(3000, 3150):  # one conversation held by many
        chats[i] = turns[:4]
    chats[7000] = [("user", str(i)) for i in range(3000)]
    chats[7001] = [("user", str(i)) for i in range(2990)] + [("user", "other")]
    rows = [(i, t if t else None, r or None, x) for i, own in chats.items() for t, (r, x) in enumerate(own)]
    rnd.shuffle(rows)
    want = plain_trie(chats)
    for size in (50_000, 7):
        # Tasks run in other processes, so the size goes there with the function.
        monkeypatch.setattr(trie, "_build", _with_stretches(size))
        found = _found(spark, rows + [(None, 1, "user", "no conversation")])
        assert len(found) == len(want) and set(found) == want
    assert _found(spark, []) == []
    assert set(_found(spark, [(5, None, None, None)])) == plain_trie({5: [("", "")]})


def _with_stretches(size):
    build = trie._build

    def sized(batches):
        from fleetspark.llm import prefix_trie as module
        before, module.STRETCH_ROWS = module.STRETCH_ROWS, size
        try:
            yield from build(batches)
        finally:
            module.STRETCH_ROWS = before
    return sized


def test_radix_node_layouts():
    keys = sorted({bytes([random.Random(i).randrange(256), i % 7]) for i in range(900)})
    root = RadixNode(b"", 0)
    for row, key in enumerate(keys):
        root.insert(key, row)
    assert root.bytes is None and root.index is None and sum(s is not None for s in root.slots) == len({k[0] for k in keys})
    for row, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            node = node.child(key[at])
            at += len(node.path)
        assert node.first <= row <= node.last and node.n_ends == 1
