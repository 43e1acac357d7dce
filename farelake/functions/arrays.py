"""SQL expressions for grouping and ranking within an array, without a shuffle."""

from collections.abc import Sequence


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`.

    Spark does not eliminate common subexpressions inside a lambda, and parsing is too expensive
    to repeat.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def struct_of(**fields: str) -> str:
    """Build a `named_struct` expression from the given fields, preserving their order."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def _is_group_start(keys: Sequence[str]) -> str:
    matches_previous = " AND ".join(
        f"sorted[i - 1].{key} <=> item.{key}" for key in keys
    )
    return f"(i = 0 OR NOT ({matches_previous}))"


def keep_first(items: str, keys: Sequence[str]) -> str:
    """Sort an array of structs and deduplicate it, keeping the first struct for each key.

    `keys` must be the leading fields of the struct.
    """
    deduplicated = f"filter(sorted, (item, i) -> {_is_group_start(keys)})"
    return let("sorted", f"sort_array({items})", deduplicated)


def flag_first(items: str, keys: Sequence[str]) -> str:
    """Like `keep_first`, but return every struct as `item` with an `is_first` flag."""
    flagged = struct_of(item="item", is_first=_is_group_start(keys))
    return let(
        "sorted", f"sort_array({items})", f"transform(sorted, (item, i) -> {flagged})"
    )


def competition_ranks(sorted_values: str) -> str:
    """Rank the values of an ascending array. Ties share a rank and leave a gap: 1, 1, 3."""
    group_starts = "array_compact(transform(ranked, (v, i) -> if(v <=> get(ranked, i - 1), NULL, i)))"
    group_size = "coalesce(get(starts, k + 1), size(ranked)) - start"
    ranks = f"flatten(transform(starts, (start, k) -> array_repeat(start + 1L, {group_size})))"
    return let("ranked", sorted_values, let("starts", group_starts, ranks))
