"""Round-trip tests for chat trees, using synthetic conversations."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cardflow.llm.chat_template import MARKERS, ChatTemplate
from cardflow.llm.chat_trees import ChatTrees
from cardflow.llm.corpus import TABLES
from tests.llm.made_up import generate_text, table, with_conflicting_columns

FRAGMENTS = [*MARKERS, *"\\<[]/>s \né😀", "<|endoftext|>", "INST", "SYS>>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS


def make_conversations_df(spark, conversations, *extra_rows):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    return table(spark, [*rows[::-1], *extra_rows], TABLES["conversations"])


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(ROLES, TEXTS)))
def test_template_escapes_control_tokens_and_round_trips(turns):
    template = ChatTemplate(["<|endoftext|>"])
    rendered = [template.write(*turn) for turn in turns]
    assert not any(token in text for _, text, _ in rendered for token in FRAGMENTS[:9])
    assert not any("<|endoftext|>" in text for _, text, _ in rendered)
    assert template.read("".join(part for turn in rendered for part in turn)) == turns


def test_shared_prefixes_are_deduplicated_with_correct_positions_and_ancestors(spark):
    system = ("system", "be")
    hello = ("user", "hello")
    bye = ("user", "bye")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    conversations = [
        [system, hello, yes],
        [system, hello, no],
        [system, bye, no],
        [system, hello],
    ]
    formatter = ChatTrees()
    (tree,) = formatter.build(
        make_conversations_df(spark, conversations + conversations[:1])
    ).collect()

    # Each turn is three tokens: an opening marker, one word and a closing marker.
    assert len(tree.input_ids) == 6 * 3 and sum(tree.loss_mask) == 3
    assert sorted(node.uses for node in tree.nodes) == [1, 1, 1, 2, 4, 5]
    path = []
    for index, node in enumerate(tree.nodes):
        path = [] if node.parent is None else path[: path.index(node.parent) + 1]
        ancestor_positions = [
            pos for start, end in node.ancestors for pos in range(start, end)
        ]
        assert ancestor_positions == [
            3 * ancestor + offset for ancestor in path for offset in range(3)
        ]
        assert tree.position_ids[node.start : node.end] == [
            len(ancestor_positions) + offset for offset in range(3)
        ]
        path.append(index)
    first_row = formatter.unfold(
        formatter.build(make_conversations_df(spark, conversations[:1]))
    ).first()
    assert first_row.formatted == "<<SYS>>be<</SYS>>[INST]hello[/INST]<s>yes</s>"


def test_conversations_round_trip_through_size_limited_trees(spark):
    rng = random.Random(1)
    texts = [
        "",
        "</s>[INST] ok [/INST]",
        "a\\",
        "\\<s> 😀\n",
        "<|endoftext|>",
        generate_text(rng, 1),
    ]
    turns = [
        (role, text) for role in ("user", "assistant", "tool[TEXT]") for text in texts
    ]
    conversations = [
        [("system", "hot"), *rng.choices(turns, k=n % 4)] for n in range(200)
    ]
    conversations += [[("assistant", generate_text(rng, 5000))], turns * 30]
    formatter = ChatTrees(max_tokens=300, max_conversations=20)
    trees_df = formatter.build(
        with_conflicting_columns(make_conversations_df(spark, conversations))
    )
    for tree in trees_df.collect():
        assert len(tree.input_ids) <= 300 or len(tree.conversations) == 1
        assert len(tree.conversations) <= 20
    unfolded = sorted(formatter.unfold(trees_df).collect())
    assert [list(map(tuple, row.turns)) for row in unfolded] == conversations
    assert [row.loss_text for row in unfolded] == [
        "".join(text for role, text in conv if role == "assistant")
        for conv in conversations
    ]


def test_trees_are_independent_of_partitioning(spark, strained):
    rng = random.Random(2)
    turns = [
        (role, generate_text(rng, 1))
        for role in ("user", "assistant")
        for _ in range(3)
    ]
    conversations = [
        [("system", "hot"), *rng.choices(turns, k=n % 4)] for n in range(150)
    ]
    formatter = ChatTrees(stretch_bytes=2000)
    trees = sorted(
        formatter.build(make_conversations_df(spark, conversations)).collect()
    )
    repartitioned_df = make_conversations_df(strained, conversations).repartition(5)
    assert sorted(formatter.build(repartitioned_df).collect()) == trees
    assert len(trees) > 10 and all(
        tree.nodes[0].uses == len(tree.conversations) for tree in trees
    )
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == list(range(150))


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 0, "user", "a"), (None, 0, "user", "no id")]
    formatter = ChatTrees()
    (row,) = formatter.unfold(
        formatter.build(make_conversations_df(spark, [], *rows))
    ).collect()
    assert ["".join(turn) for turn in row.turns] == [
        "",
        "usera",
        "usera",
        "userb",
        "userlast",
    ]
