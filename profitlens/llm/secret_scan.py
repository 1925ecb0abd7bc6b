"""Secrets in texts: certain ones by their form, weaker ones where credential parts stand together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
LOGIN = (r"""(?i:user(?:name|_?id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
         r"[A-Za-z0-9._@-]{3,}")
ENDPOINT = r"""[a-z][a-z0-9+.-]{1,15}://[^\x00-\x20"'<>]+"""
#: A run with digits, small and capital letters, as random keys have them.
MIXED = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
         r"[A-Za-z0-9+/_-]{20,}")

#: Order of spans that start at the same place.
KINDS = ("assign", "access", "hex", "login", "key")
#: Code points between the parts of one credential.
SCOPE = 200
MASK = "[secret]"


def _found(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` with their places: the texts between matches give the offsets."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    lengths = F.transform(found, F.char_length)

    def total(x: Column, n: Column) -> Column:
        return F.aggregate(F.slice(x, F.lit(1), n), F.lit(0), lambda a, b: a + b)

    def span(match: Column, i: Column) -> Column:
        start = total(gaps, i + 1) + total(lengths, i)
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (start + F.char_length(match)).alias("end"), match.alias("match"))

    return F.transform(found, span)


def _near(parts: Column, others: Column, scope: int) -> Column:
    """Those of ``parts`` that have one of ``others`` at most ``scope`` code points away."""
    return F.filter(parts, lambda p: F.exists(
        others, lambda o: (o["start"] <= p["end"] + scope) & (o["end"] >= p["start"] - scope)))


def _outside(parts: Column, others: Column) -> Column:
    """Those of ``parts`` that overlap none of ``others``."""
    return F.filter(parts, lambda p: ~F.exists(
        others, lambda o: (o["start"] < p["end"]) & (o["end"] > p["start"])))


def _bare(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (start, kind, end), sorted, in code points.

    ``base_spans`` are the certain finds: values assigned to a password-like name (6 characters or
    more), access identifiers (20 or more) and runs of small hexadecimal digits (24 or more).
    ``spans`` adds the parts of credentials that are too weak alone: mixed random keys, reported
    where a login, an access identifier or an endpoint stands within ``scope`` code points, and
    logins within that distance of a key.  The parts of a row are joined within the row, so nothing
    is shuffled and a frequent text, source or id needs no care.  Null and empty texts have no
    spans.  Every row is judged alone; rows and other columns stay as they are, but columns named
    like the added ones are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")

    def guarded(pattern: str, kind: str, hint: Column) -> Column:
        return F.when(hint, _found(text, pattern, kind)).otherwise(none)

    assigned = F.filter(guarded(ASSIGNED, "assign", text.rlike(ASSIGNED)),
                        lambda s: F.char_length(_value(s["match"])) >= 6)
    access = F.filter(guarded(ACCESS, "access", text.contains("AKIA")),
                      lambda s: s["end"] - s["start"] >= 20)
    strong = F.struct(assigned.alias("assigned"), access.alias("access"),
                      guarded(HEX, "hex", text.rlike(HEX)).alias("hex"))
    weak = F.struct(guarded(LOGIN, "login", text.rlike(LOGIN)).alias("logins"),
                    guarded(ENDPOINT, "key", text.contains("://")).alias("endpoints"))
    found = docs.withColumns({"_strong": strong, "_weak": weak})
    s, w = F.col("_strong"), F.col("_weak")
    places = F.concat(w["logins"], w["endpoints"], s["access"])
    keys = F.when(F.size(places) > 0, _found(text, MIXED, "key")).otherwise(none)
    found = found.withColumn("_keys", _outside(
        _outside(_near(keys, places, scope), w["endpoints"]),
        F.concat(s["assigned"], s["access"], s["hex"])))
    base = F.concat(s["assigned"], s["access"], s["hex"])
    logins = _outside(_near(w["logins"], F.col("_keys"), scope), base)
    return found.withColumns({
        "base_spans": F.array_sort(_bare(base)),
        "spans": F.array_sort(_bare(F.concat(base, F.col("_keys"), logins))),
    }).drop("_strong", "_weak", "_keys")


def _value(match: Column) -> Column:
    """The value in a match of ``ASSIGNED``."""
    return F.regexp_extract(match, ASSIGNED, 1)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """``text`` with every stretch that ``spans`` cover replaced by one ``mask``."""
    ends = F.transform(spans, lambda s: s["end"])

    def piece(span: Column, i: Column) -> Column:
        before = F.when(i == 0, 0).otherwise(F.array_max(F.slice(ends, F.lit(1), i)))
        return F.when((span["start"] >= before) | (i == 0), F.concat(
            F.substr(text, before + 1, span["start"] - before), F.lit(mask))).otherwise("")

    rest = F.substr(text, F.array_max(ends) + 1)
    return F.when(F.size(spans) > 0, F.concat(
        F.array_join(F.transform(spans, piece), ""), rest)).otherwise(text)
