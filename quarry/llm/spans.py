"""Spans of regular-expression matches inside texts, as column expressions.

A span is a struct of ``start``, ``rank`` (of its kind), ``end`` and ``kind``, so
that sorted spans lie in text order.  Places count code points; ends are exclusive.
Patterns should use possessive repeats: Java follows those in a loop, while a
greedy group on a very long run can exhaust the stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
#: Code points in a block of text.
BLOCK = 1_024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def none(kind: str = SPAN) -> Column:
    return F.array().cast(f"array<{kind}>")


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, such as running sums.

    Steps of doubling width join ever longer stretches, so time grows with ``n * log(n)``.
    """
    def widen(state: Column, width: Column) -> Column:
        return F.transform(state, lambda x, i: F.when(i < width, x).otherwise(join(F.get(state, i - width), x)))

    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, values, widen)


def matches(text: Column, pattern: str, kind: str, rank: int, accept: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches; those that ``accept`` turns down are dropped, without another try."""
    def place(found: Column) -> Column:
        widths = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))

        def span(end: Column, match: Column) -> Column:
            made = F.struct((end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
            return F.when(accept(match), made) if accept else made

        return F.filter(F.zip_with(let(widths, lambda w: running(w, lambda a, b: a + b)), found, span), lambda s: s.isNotNull())

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none()).otherwise(place(m)))


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others.

    Spans lie at their end and others at their start in one sorted list; a span is
    free if all others before it end before it starts.
    """
    def entries(of: Column, at: str, other: bool) -> Column:
        return F.transform(of, lambda s: F.struct(s[at].alias("at"), F.lit(other).alias("other"), s.alias("span")))

    def free(line: Column) -> Column:
        reach = running(F.transform(line, lambda e: F.when(e["other"], e["span"]["end"]).otherwise(0)), F.greatest)
        kept = F.zip_with(line, reach, lambda e, end: F.when(~e["other"] & (end <= e["span"]["start"]), e["span"]))
        return F.filter(kept, lambda s: s.isNotNull())

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(
        let(F.array_sort(F.concat(entries(spans, "end", False), entries(others, "start", True))), free))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in text order, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def cutter(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``use(cut)``, where ``cut(start, end)`` is that part of the text.

    The text is split into blocks once, as a plain substring counts its way from the
    beginning of the text each time.
    """
    def with_blocks(blocks: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.when(end > start, F.substring(near, start - first * BLOCK + 1, end - start)).otherwise("")

        return use(cut)

    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0)), with_blocks)


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span, or each group of overlapping ones, replaced by its first kind in square brackets."""
    def fill(found: Column) -> Column:
        def join(reach: Column) -> Column:
            def piece(cut: Callable[[Column, Column], Column]) -> Callable[[Column, Column], Column]:
                def of(s: Column, i: Column) -> Column:
                    before = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
                    return F.when((i > 0) & (s["start"] < before), "").otherwise(F.concat(cut(before, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
                return of

            return cutter(text, lambda cut: F.concat(F.array_join(F.transform(found, piece(cut)), ""),
                                                     cut(F.get(reach, F.size(reach) - 1), F.length(text))))

        return let(running(F.transform(found, lambda s: s["end"]), F.greatest), join)

    return let(F.array_sort(spans), lambda found: F.when(F.size(found) > 0, fill(found)).otherwise(text))
