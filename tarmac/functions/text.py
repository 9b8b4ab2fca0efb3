"""Text cleaning expressions: trimming, title case and synonym lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.aliases import invert

# A letter is capitalised at the start of the text and after white space
# or any ASCII punctuation mark except the apostrophe.
WORD_BREAK = r"[\s\p{Punct}&&[^']]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _title_case_by_char(text: Column) -> Column:
    chars = F.split(F.lower(F.trim(text)), "")
    capped = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | F.try_element_at(chars, i).rlike(WORD_BREAK), F.upper(ch)
        ).otherwise(ch),
    )
    return F.array_join(capped, "")


# initcap starts a word only after a plain space.  Appending MARK + space to
# every break character lets initcap see those words too; removing the
# pairs afterwards restores the text.  MARK is the NUL character, which text
# data does not hold.  Text holding it, or a letter whose title case is not
# its upper case (the Latin digraphs and Greek letters with a subscript
# iota), is title-cased character by character instead.
MARK = "\u0000"
SLOW_PATH = "[\u0000\u01C4-\u01CC\u01F1-\u01F3\u1F80-\u1FFF]"


def title_case(c: str | Column) -> Column:
    """Title case of the space-trimmed text; NULL stays NULL.

    The text is lower-cased, then the first character and every character
    that follows white space or punctuation (apostrophes excepted) is
    upper-cased, so ``plain t-shirt`` becomes ``Plain T-Shirt`` and
    ``côte d'ivoire`` becomes ``Côte D'ivoire``.  Built from native string
    functions, so it runs inside generated code.
    """
    text = col_of(c)
    marked = F.regexp_replace(F.lower(F.trim(text)), f"({WORD_BREAK})", f"$1{MARK} ")
    fast = F.replace(F.initcap(marked), F.lit(f"{MARK} "), F.lit(""))
    return F.when(text.rlike(SLOW_PATH), _title_case_by_char(text)).otherwise(fast)


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col_of(c)))


def lookup(key: Column, mapping: dict[str, str]) -> Column:
    """Value of ``key`` in a literal map, NULL when absent."""
    if not mapping:
        return F.lit(None).cast("string")
    literal = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
    return F.try_element_at(literal, key)


def canonical(c: str | Column, groups: dict[str, list[str]]) -> Column:
    """Canonical value for the spelling ``upper(trim(c))``, NULL when unlisted."""
    return lookup(upper_trim(c), invert(groups))
