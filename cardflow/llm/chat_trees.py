"""Build prefix trees of conversations so that shared turns are tokenized and trained on once.

Sorting conversations by their turns makes those with a common prefix adjacent, in depth-first tree
order. The sort runs on hashes and the result is split into equal-sized chunks; the texts are then
shuffled by chunk. This avoids skew: a system prompt shared by a third of all conversations costs
one extra copy per tree and never produces a larger task.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, takewhile
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cardflow.llm.blocks import BLOCK_BYTES
from cardflow.llm.chat_template import MARKERS, ChatTemplate
from cardflow.llm.corpus import store, text_or_empty
from cardflow.llm.tokens import Decoder, Encoder, load_tokenizer, share
from cardflow.operators.joins import broadcast_if_small
from cardflow.operators.ordered import with_preceding_aggregates
from cardflow.session import get_shuffle_partitions
from cardflow.tasks import Batches, map_batches

# Maps each conversation id to its (role, text) turns.
_Conversations = dict[int, list[tuple[str, str]]]

# Fixed overhead added to each turn's size, so even an empty conversation gets a unique offset.
_TURN_BYTES = 32

_TREE_SCHEMA = (
    "tree_id bigint, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<start int, end int, parent int, uses int, "
    "ancestors array<struct<start int, end int>>>>, "
    "conversations array<struct<conv_id bigint, node int>>"
)
_DECODED_SCHEMA = (
    "conv_id bigint, formatted string, turns array<struct<role string, text string>>, "
    "loss_text string"
)


@dataclass(frozen=True)
class ChatTrees:
    """Formats rows of ``conv_id``, ``turn``, ``role`` and ``text`` as token trees.

    Conversations are added to a tree until it would exceed ``max_tokens`` or ``max_conversations``.
    They are never truncated: an oversized conversation gets its own tree and, like a document, must
    fit in a task's memory. Trees never span chunks, the units of about ``stretch_bytes`` of text
    that a task processes at once. Template markers are added to the tokenizer as special tokens.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), role and text,
    and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped.
    """

    max_tokens: int = 16_384
    max_conversations: int = 1024
    tokenizer_path: str | None = None
    stretch_bytes: int = BLOCK_BYTES

    def build(self, turns_df: DataFrame) -> DataFrame:
        """Return one row per tree, with its tokens in depth-first order.

        ``position_ids`` holds each token's position in its conversations, and ``loss_mask`` selects
        the assistant's text. Each entry in ``nodes`` is a turn: its tokens ``start:end`` attend
        causally to each other and to the ``ancestors`` intervals, and ``uses`` counts the
        conversations sharing it. ``conversations`` maps each conversation to its last node. The
        output is independent of the input partitioning.
        """
        tokenizer = share(turns_df.sparkSession, self.tokenizer())
        schema = to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA))

        def build_trees(batches: Batches) -> Batches:
            encoder = Encoder(tokenizer.value)
            template = _build_template(tokenizer.value)
            for conversations in _iter_conversation_groups(batches):
                trees = [_Tree()]
                for conv_id, path in _tokenize_conversations(
                    conversations, encoder, template
                ):
                    if not trees[-1].has_room(
                        path, self.max_tokens, self.max_conversations
                    ):
                        trees.append(_Tree())
                    trees[-1].add(conv_id, path)
                yield pa.RecordBatch.from_pylist([tree.row() for tree in trees], schema)

        return map_batches(
            _partition_and_sort_turns(turns_df, self.stretch_bytes),
            build_trees,
            _TREE_SCHEMA,
        )

    def unfold(self, trees_df: DataFrame) -> DataFrame:
        """Reconstruct each conversation by decoding the tokens its last turn attends to.

        Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and
        ``loss_text``, the unescaped text selected by the loss mask.
        """
        tokenizer = self.tokenizer()
        decoder = Decoder(tokenizer)
        template = _build_template(tokenizer)
        schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

        def decode_trees(batches: Batches) -> Batches:
            for batch in batches:
                for tree in batch.to_struct_array():
                    rows = list(_decode_tree(tree, decoder, template))
                    yield pa.RecordBatch.from_pylist(rows, schema)

        projected_df = trees_df.select(
            "input_ids", "loss_mask", "nodes", "conversations"
        )
        return map_batches(projected_df, decode_trees, _DECODED_SCHEMA)

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer used to encode the trees, including the template markers."""
        tokenizer = load_tokenizer(self.tokenizer_path)
        tokenizer.add_special_tokens(list(MARKERS))
        return tokenizer


class _Turn(NamedTuple):
    ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _Node:
    start: int
    end: int
    parent: int | None
    ancestors: list[tuple[int, int]]
    uses: int = 0

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]

    def positions(self) -> np.ndarray:
        prefix_length = sum(end - start for start, end in self.ancestors)
        return np.arange(
            prefix_length, prefix_length + self.end - self.start, dtype=np.int32
        )


@dataclass
class _Tree:
    """A prefix tree built from sorted conversations, each branching off the previous one."""

    nodes: list[_Node] = field(default_factory=list)
    turns: list[_Turn] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    last_path: list[int] = field(default_factory=list)

    def has_room(
        self, path: list[_Turn], max_tokens: int, max_conversations: int
    ) -> bool:
        if not self.nodes:
            return True
        num_new_tokens = sum(len(turn.ids) for turn in path[len(self._shared(path)) :])
        within_token_limit = (
            not num_new_tokens or self.nodes[-1].end + num_new_tokens <= max_tokens
        )
        return within_token_limit and len(self.conversations) < max_conversations

    def add(self, conv_id: int, path: list[_Turn]) -> None:
        self.last_path = node_path = self._shared(path)
        for turn in path[len(node_path) :]:
            start = self.nodes[-1].end if self.nodes else 0
            parent = node_path[-1] if node_path else None
            ancestors = self.nodes[parent].lineage() if node_path else []
            node_path.append(len(self.nodes))
            self.nodes.append(_Node(start, start + len(turn.ids), parent, ancestors))
            self.turns.append(turn)
        for index in node_path:
            self.nodes[index].uses += 1
        self.conversations.append((conv_id, node_path[-1]))

    def row(self) -> dict:
        return {
            "tree_id": min(self.conversations)[0],
            "input_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": np.concatenate([node.positions() for node in self.nodes]),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": list(map(vars, self.nodes)),
            "conversations": self.conversations,
        }

    def _shared(self, path: list[_Turn]) -> list[int]:
        """Return the node indices of the prefix shared with the previous conversation."""
        pairs = zip(self.last_path, path, strict=False)
        prefix = takewhile(
            lambda pair: np.array_equal(self.turns[pair[0]].ids, pair[1].ids), pairs
        )
        return [node for node, _ in prefix]


def _build_template(tokenizer: Tokenizer) -> ChatTemplate:
    added_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    return ChatTemplate(sorted(added_tokens.difference(MARKERS)))


def _partition_and_sort_turns(turns_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return ``stretch`` (the chunk id), ``conv_id``, ``role`` and ``text``, sorted per chunk."""
    turns_df = turns_df.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    return (
        turns_df.join(broadcast_if_small(_conversation_offsets(turns_df)), "conv_id")
        .withColumn("stretch", F.expr(f"place div {chunk_bytes}"))
        .repartition(get_shuffle_partitions(turns_df.sparkSession), "stretch")
        .sortWithinPartitions("place", F.asc_nulls_last("turn"), "role", "text")
        .select("stretch", "conv_id", "role", "text")
    )


def _conversation_offsets(turns_df: DataFrame) -> DataFrame:
    """Compute each conversation's byte offset (``place``) when sorted by its turn hashes."""
    turn_key = F.struct(
        F.isnull("turn"), "turn", F.xxhash64("role", "text").alias("hash")
    )
    paths_df = turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_key))["hash"].alias("path"),
        F.sum(F.octet_length("role") + F.octet_length("text") + _TURN_BYTES).alias(
            "bytes"
        ),
    )
    offsets_df = with_preceding_aggregates(
        store(paths_df), [], ["path", "conv_id"], sums={"place": F.col("bytes")}
    )
    return store(offsets_df.select("conv_id", "place"))


def _iter_conversation_groups(batches: Batches) -> Iterator[_Conversations]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for _, chunk_rows in groupby(rows, itemgetter(0)):
        conversations = groupby(chunk_rows, itemgetter(1))
        yield {
            conv_id: [turn[2:] for turn in turns] for conv_id, turns in conversations
        }


def _tokenize_conversations(
    conversations: _Conversations, encoder: Encoder, template: ChatTemplate
) -> Iterator[tuple[int, list[_Turn]]]:
    distinct_turns = list(
        dict.fromkeys(turn for path in conversations.values() for turn in path)
    )
    parts = [part for turn in distinct_turns for part in template.write(*turn)]
    ids, bounds = encoder.encode(pa.array(parts, pa.large_string()))
    tokenized = {}
    for index, (role, text) in enumerate(distinct_turns):
        start, text_start, text_end, end = bounds[3 * index : 3 * index + 4]
        mask = np.zeros(end - start, bool)
        mask[text_start - start : text_end - start] = role == "assistant"
        tokenized[role, text] = _Turn(ids[start:end], mask)
    for conv_id, path in conversations.items():
        yield conv_id, [tokenized[turn] for turn in path]


def _decode_tree(
    tree: pa.StructScalar, decoder: Decoder, template: ChatTemplate
) -> Iterator[dict]:
    ids = tree["input_ids"].values.to_numpy()
    mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
    for conversation in tree["conversations"].as_py():
        node = tree["nodes"][conversation["node"]].as_py()
        indices = np.concatenate(
            [np.arange(i["start"], i["end"]) for i in [*node["ancestors"], node]]
        )
        formatted = decoder.decode(ids[indices])
        loss_text = decoder.decode(ids[indices[mask[indices]]])
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": template.read(formatted),
            "loss_text": template.unescape(loss_text),
        }
