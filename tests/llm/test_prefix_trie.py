"""The conversation trie against brute force over lists of turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from barsmith.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path int, depth string"  # the last two clash with names in use


def brute_force(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(set), defaultdict(int), defaultdict(int)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node, of in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(of) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {(min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, of in members.items()}


def test_two_fattest_numbers():
    for low in range(70):
        for high in range(low + 1, 90):
            assert prefix_trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


@pytest.mark.parametrize("kept", [prefix_trie.TRIE_KEYS, 20])
def test_trie_equals_brute_force(frame, monkeypatch, kept):
    monkeypatch.setattr(prefix_trie, "TRIE_KEYS", kept)
    rng = random.Random(kept)
    # Made-up turns; few different ones, so that conversations share beginnings of any length.
    conversations = {}
    for conversation in rng.sample(range(-50, 30_000), 250):
        start = list(conversations[rng.choice(list(conversations))]) if conversations and rng.random() < 0.7 else []
        conversations[conversation] = start[: rng.randint(0, 40)] + [(rng.choice(("user", "")), rng.choice(("", "é", "yes", "yes " * 30))) for _ in range(rng.choice((0, 0, 1, 3, 30)))]
    rows = [(c, None if at == 0 else at, role or None, text or None, 1, "x") for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = prefix_trie.conversation_trie(frame([*rows, (None, 1, "user", "x", 1, "x")], TURNS), frame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, brute_force(conversations)))


def test_repeated_turns_and_empty_tables(frame):
    rows = [(1, 5, "user", "a", 1, "x"), (1, 5, "user", "a", 1, "x"), (2, 5, "user", "a", 1, "x")]  # made up
    found = {(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in prefix_trie.conversation_trie(frame(rows, TURNS)).collect()}
    assert found == {(1, 0, 2, 1, 1), (1, 1, 2, 1, 1), (1, 2, 1, 1, 0)}
    assert prefix_trie.conversation_trie(frame([], TURNS)).isEmpty()
