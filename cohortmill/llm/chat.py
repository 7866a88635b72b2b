"""Format conversations for fine-tuning using only built-in Spark functions.

A template defines each role's markers, which roles contribute to the loss, and a finite-state machine of valid role
transitions. The state is just the previous turn's role, so each transition is validated on its own row and a very
long conversation can be distributed across many tasks.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, any_of, as_column
from cohortmill.llm.corpus import text_or_empty
from cohortmill.operators.ordered import lead, build_ordered_groups, row_number, lag

_ESCAPE_CHARACTERS = set("&#;0123456789")


@dataclass(frozen=True)
class Role:
    """A role's turn markers, the roles allowed to follow it, and whether its text contributes to the loss."""

    opening: str
    closing: str
    followed_by: Collection[str]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. Every marker starts with one of the ``controls``, which are escaped in text to prevent injection.

    A turn with an undeclared role uses the three ``other_role`` markers, with the role name after the first and the
    text after the second. With ``loss_on_closing``, the loss mask also covers the closing markers of trained turns.
    """

    controls: Sequence[str]
    begin: str
    roles: Mapping[str, Role]
    other_role: tuple[str, str, str]
    first_roles: Collection[str]
    last_roles: Collection[str]
    loss_on_closing: bool = False

    def __post_init__(self):
        openings = [self.other_role[0], *(role.opening for role in self.roles.values())]
        markers = [
            *openings,
            *self.other_role,
            *(role.closing for role in self.roles.values()),
        ]
        if not all(marker.startswith(tuple(self.controls)) for marker in markers):
            raise ValueError("every marker must begin with a control string")
        if any(left.startswith(right) for left, right in permutations(openings, 2)):
            raise ValueError("no opening may begin with another")
        if not all(self.controls) or _ESCAPE_CHARACTERS & set("".join(self.controls)):
            raise ValueError(
                "control strings must not be empty or hold digits, '&', '#' or ';'"
            )
        for left, right in product(self.controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&#;"),
            *((control, f"&#{i};") for i, control in enumerate(self.controls)),
        ]

    def escape(self, text: Column) -> Column:
        """Replace each control string, and the escape character itself, with a numbered entity."""
        return reduce(
            lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
            self._escapes,
            text,
        )

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, F.lit(pair[1]), F.lit(pair[0])),
            self._escapes[::-1],
            text,
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid. ``state`` is null for the first turn."""
        can_follow = any_of(
            (state == name) & role.isin(*spec.followed_by)
            for name, spec in self.roles.items()
        )
        return F.when(state.isNull(), role.isin(*self.first_roles)).otherwise(
            can_follow
        )


INSTRUCT = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=["user"]),
        "user": Role("[INST]", "[/INST]", followed_by=["assistant"]),
        "assistant": Role("[REPLY]", "</s>", followed_by=["user"], loss=True),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    first_roles=["system", "user"],
    last_roles=["user", "assistant"],
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    conv_id: ColumnOrName = "conv_id",
    turn: ColumnOrName = "turn",
    role: ColumnOrName = "role",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Format each input row as ``conv_id``, a 1-based ``turn_no``, ``allowed``, and ``segments`` of ``text, loss``.

    ``allowed`` is false for an invalid role transition, or for a final turn whose role is not in ``last_roles``.
    Invalid turns are still formatted. A null text or role is treated as an empty string, and text is never truncated.
    Null conversation ids are grouped as one conversation, and null turn numbers sort first. Rows with the same turn
    number, including duplicates, are all retained and ordered by role and the MD5 of the text. Other columns are
    ignored, and empty input produces empty output.
    """
    turns_df = turns.select(
        as_column(conv_id).alias("conv_id"),
        as_column(turn).alias("turn"),
        text_or_empty(role).alias("role"),
        F.md5(text_or_empty(text)).alias("text_hash"),
        text_or_empty(text).alias("text"),
    )
    ordered_turns = build_ordered_groups(
        turns_df, by=["conv_id"], order=["turn", "role", "text_hash"]
    )
    ordered_turns = ordered_turns.scan(
        turn_no=row_number(), state=lag("role"), next_role=lead("role")
    ).rows
    continues_or_can_end = F.col("next_role").isNotNull() | F.col("role").isin(
        *template.last_roles
    )
    allowed = template.allows(F.col("state"), F.col("role")) & continues_or_can_end
    return ordered_turns.select(
        "conv_id",
        "turn_no",
        allowed.alias("allowed"),
        _build_segments(template).alias("segments"),
    )


def assemble_conversations(formatted_turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per conversation: ``conv_id, segments, first_error, formatted, valid``.

    ``formatted`` is the concatenated segment text. ``first_error`` is the number of the first invalid turn, or null
    if the conversation is ``valid``. Each conversation must fit in a single row; ``format_turns`` has no such limit.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("turn_no", "segments")))[
        "segments"
    ]
    first_error = F.min(F.when(~F.col("allowed"), F.col("turn_no")))
    return (
        formatted_turns.groupBy("conv_id")
        .agg(
            F.flatten(sorted_segments).alias("segments"),
            first_error.alias("first_error"),
        )
        .withColumns(
            {
                "formatted": F.array_join("segments.text", ""),
                "valid": F.col("first_error").isNull(),
            }
        )
    )


def parse_turns(formatted: ColumnOrName, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text into an array of ``role, text`` structs."""

    def to_regex(markers: Collection[str]) -> str:
        return "|".join(
            "".join(f"\\x{{{ord(character):x}}}" for character in marker)
            for marker in markers
        )

    name_start, name_end, other_closing = template.other_role
    role_by_opening = {role.opening: name for name, role in template.roles.items()}
    closings = sorted(
        {other_closing, *(role.closing for role in template.roles.values())},
        reverse=True,
    )
    header = f"({to_regex(role_by_opening)})|{to_regex([name_start])}(.*?){to_regex([name_end])}"
    pattern = F.lit(f"(?s)(?:{header})(.*?)(?:{to_regex(closings)})")
    captures = [
        F.regexp_extract_all(as_column(formatted), pattern, group).alias(name)
        for group, name in enumerate(["opening", "name", "text"], start=1)
    ]

    def parse_match(match: Column) -> Column:
        role = F.coalesce(
            _map_lookup(role_by_opening, match["opening"]),
            template.unescape(match["name"]),
        )
        return F.struct(
            role.alias("role"), template.unescape(match["text"]).alias("text")
        )

    return F.transform(F.arrays_zip(*captures), parse_match)


def extract_loss_text(
    segments: ColumnOrName, template: ChatTemplate = INSTRUCT
) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    loss_segments = F.filter(as_column(segments), lambda segment: segment["loss"])
    return template.unescape(F.array_join(loss_segments["text"], ""))


def _map_lookup(mapping: Mapping[str, str | bool], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry)), key
    )


def _build_segments(template: ChatTemplate) -> Column:
    def get_role_field(field: str, default: Column) -> Column:
        value_by_role = {
            name: getattr(role, field) for name, role in template.roles.items()
        }
        return F.coalesce(_map_lookup(value_by_role, F.col("role")), default)

    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    name_start, name_end, other_closing = map(F.lit, template.other_role)
    begin = F.when(F.col("turn_no") == 1, template.begin).otherwise("")
    opening = get_role_field(
        "opening", F.concat(name_start, template.escape(F.col("role")), name_end)
    )
    loss = get_role_field("loss", F.lit(False))
    return F.array(
        make_segment(F.concat(begin, opening), F.lit(False)),
        make_segment(template.escape(F.col("text")), loss),
        make_segment(
            get_role_field("closing", other_closing),
            loss & F.lit(template.loss_on_closing),
        ),
    )
