"""The conversation trie against one built in memory, and its queue."""

import hashlib
import random

from taxilake.llm import prefix_trie


def plain_trie(conversations):
    """Rows of the trie over {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves.get(node) or 1
        saved[node] = saved.get(node, 0) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            for totals, own in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                totals[node[:-1]] = totals.get(node[:-1], 0) + own
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        yield (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children.get(node, 0), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        )


def made_up_conversations():
    """Random turns with one opening that a third of all share, copies, and one long conversation."""
    choose = random.Random(4)
    turn = lambda: (choose.choice(["user", "assistant", ""]), choose.choice(["", "a", "bé", "ccc"]))
    conversations = {k: [turn() for _ in range(choose.randrange(5))] for k in range(120)}
    conversations |= {k: [("system", "same"), *(turn() for _ in range(choose.randrange(3)))] for k in range(200, 260)}
    conversations |= {k: [("user", "copied"), ("assistant", "text")] for k in range(300, 340)}
    return conversations | {400: [turn() for _ in range(150)], -3: []}


def test_trie_equals_one_built_in_memory(spark):
    conversations = made_up_conversations()
    rows = [(c, k or None, role or None, text or None, c) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie.shared_openings(turns, ids).collect()]
    order = lambda row: (row[1], row[0], row[3:])
    assert sorted(got, key=order) == sorted(plain_trie(conversations), key=order)
    members = prefix_trie.prefixes(turns, ids).cache()
    spilling = {(r.a, r.b): r[4:] for r in prefix_trie.trie_nodes(members, queue_limit=3).collect()}
    assert spilling == {(r.a, r.b): r[4:] for r in prefix_trie.trie_nodes(members).collect()}
    chunks = {r.ends_sha256 for r in prefix_trie.ends_digest(members, chunk=7).collect()}
    assert chunks == {row[-1] for row in got} - {hashlib.sha256(b"").hexdigest()}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.shared_openings(turns).count() == 0


def test_queue_keeps_its_order_when_it_spills():
    choose, queue, plain, out = random.Random(1), prefix_trie.SpillingQueue(limit=5), [], []
    for _ in range(400):
        if choose.random() < 0.6:
            item = (choose.randrange(50), choose.randrange(5))
            queue.push(item)
            plain.append(item)
        elif plain:
            assert queue.peek() == min(plain)
            out.append(queue.pop())
            plain.remove(out[-1])
    assert [queue.pop() for _ in range(len(plain))] == sorted(plain) and queue.peek() is None
