"""Place-name and corridor-label helpers for display.

Display forms are lossy (``BOGOTA BOGOTA D. C.`` shows as ``Bogota Bogota D.``)
and are never used as keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonkm.schema import CORRIDOR_ARROW


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(s: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Letters are any Unicode letters, accented ones included; every other
    character (digits, dots, dashes, spaces, combining marks) ends a run and is
    left as it is, so ``D. C.`` stays ``D. C.`` and ``PUERTO-CLARO`` becomes
    ``Puerto-Claro``. Spark's ``initcap`` only starts words after spaces.
    """
    runs = F.regexp_extract_all(_col(s), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(s).isNotNull(), F.array_join(cased, ""))


def short_place(name: Column | str) -> Column:
    """Headline form of a place: its first run of non-whitespace, title-cased."""
    return title_case(F.regexp_extract(_col(name), r"(?U)\S+", 0))


def table_place(name: Column | str) -> Column:
    """Table form of a place: drop the last ``' '`` and what follows, then title-case.

    Only the single space counts as a separator, so a name with no space stays
    whole and a trailing space removes nothing else.
    """
    return title_case(F.regexp_replace(_col(name), r" [^ ]*$", ""))


def corridor_label(origin: Column | str, dest: Column | str) -> Column:
    """``origin → dest`` byte for byte; a null name gives a null label."""
    return F.concat(_col(origin), F.lit(CORRIDOR_ARROW), _col(dest))


def corridor_origin(label: Column | str) -> Column:
    """The part of a corridor label before its first arrow."""
    return F.substring_index(_col(label), CORRIDOR_ARROW, 1)


def corridor_dest(label: Column | str) -> Column:
    """The part of a corridor label after its first arrow; null when it has none."""
    lab = _col(label)
    pos = F.instr(lab, CORRIDOR_ARROW)
    return F.when(pos > 0, lab.substr(pos + F.lit(len(CORRIDOR_ARROW)), F.lit(1 << 30)))
