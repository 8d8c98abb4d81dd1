"""Line-first quality rules.

Web text fails line by line: menus, legal notices and symbol noise sit between
good paragraphs. Each line is judged on its own, failing lines are removed, and
a document is rejected only if too much of its text went with them. All rules
are column expressions over one row, so the job is a single pass without a
shuffle, whatever the size of a source or a group of copies.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import WORD_BREAKS, let, split_words, unused_name

SYMBOLS = r"[#*$%&|<>]"

# A line is navigation when it is cut into several short cells or crumbs.
NAVIGATION = r"[|»›•·]"

# Phrases of notices that repeat on every page of a site.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|"
               r"(?:use|uses|accept) cookies|enable javascript|javascript is disabled|"
               r"subscribe to our newsletter|licen[sc]ed under|click here to)\b"
               r"|(?iu)(?<!\p{L})(?:alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|verwende[nt] cookies|"
               r"tous droits réservés|politique de confidentialité|conditions d['’]utilisation|utilis(?:e|ons) des cookies|"
               r"todos los derechos reservados|política de (?:privacidad|cookies)|(?:términos|condiciones) de uso|"
               r"utiliza(?:mos)? cookies)(?!\p{L})")

# Whole lines that name a part of a site, as menus do.
MENU_ENTRY = (r"(?iu)^\s*(?:home(?:page)?|about(?: us)?|contact(?: us)?|news|blog|shop|cart|login|log in|sign (?:in|up)|register|"
              r"search|sitemap|faq|help|support|careers|privacy|imprint|"
              r"startseite|über uns|kontakt|impressum|datenschutz|anmelden|suche|warenkorb|hilfe|"
              r"accueil|à propos|contactez-nous|connexion|recherche|panier|mentions légales|aide|"
              r"inicio|sobre nosotros|quiénes somos|contacto|iniciar sesión|buscar|carrito|ayuda)\s*$")

# Runs of marks that prose does not contain: "!!", "***", "%%%".
NOISE = r"[#*$%&]{3}|!!"


def failing_rule(line: Column) -> Column:
    """Name of the first rule that a line breaks, or NULL.

    * ``punctuation``: noise marks follow at least every fifth word;
    * ``navigation``: three or more cell or crumb separators, at least one per five words;
    * ``boilerplate``: a phrase of a site notice.
    """
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    separators = F.regexp_count(line, F.lit(NAVIGATION))
    return (F.when(F.regexp_count(line, F.lit(NOISE)) * 5 >= n_words, "punctuation")
            .when((separators >= 3) & (separators * 5 >= n_words), "navigation")
            .when(line.rlike(BOILERPLATE), "boilerplate"))


def outside_menus(lines: Column) -> Column:
    """The lines that are not in a menu with one entry per line.

    A menu is a run of three or more short lines without an end mark, of which
    one at most three lines away names a part of a site. Poems, lists of
    ingredients and code have such runs, too, but no such names.
    """
    short = F.transform(lines, lambda x: ~x.rlike(r"[.!?…:;,\"'”»)][\x20\x09-\x0D]*$")
                        & (F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+")) <= 3))

    def in_run(flags: Column, i: Column) -> Column:
        def at(k: int) -> Column:
            return F.coalesce(F.get(flags, i + k), F.lit(False))
        return at(0) & (at(-1) & at(-2) | at(-1) & at(1) | at(1) & at(2))

    names = F.transform(lines, lambda x: x.rlike(MENU_ENTRY))

    def near_name(named: Column, i: Column) -> Column:
        return reduce(or_, [F.coalesce(F.get(named, i + k), F.lit(False)) for k in range(-3, 4)])

    return let(names, lambda named: F.when(F.exists(named, lambda x: x), let(short, lambda flags: F.filter(
        lines, lambda x, i: ~(in_run(flags, i) & near_name(named, i))))).otherwise(lines))


def repeated_window_words(words: Column, size: int) -> Column:
    """Words covered by ``size``-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash within one text. Only texts with a
    repeated window pay for the sort that locates it.
    """
    hashes = F.when(F.size(words) >= size,
                    F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)),
                                lambda i: F.xxhash64(F.slice(words, i, F.lit(size)))))

    def located(hashed: Column) -> Column:
        pairs = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(pairs, lambda s: let(
            F.sort_array(F.transform(
                F.filter(s, lambda x, k: F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.when(k > 0, F.get(s, k - 1)["h"]) == x["h"], F.lit(False))),
                lambda x: x["i"])),
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - at, F.lit(size)))),
                F.lit(0).cast("long"), lambda total, n: total + n)))

    return let(hashes, lambda h: F.when(
        h.isNull() | (F.size(F.array_distinct(h)) == F.size(h)), F.lit(0).cast("long")).otherwise(located(h)))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5, min_words: int = 20,
                max_repeated: int = 30, window: int = 8) -> DataFrame:
    """Judge every line of every text and add the cleaned text and its figures.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words``,
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated windows), ``clean_text``,
    ``lost`` (share of the text's characters in removed lines) and ``kept``.

    A NULL text counts as no words and is rejected; its ``clean_text`` is ''.
    Columns of ``docs`` with the names above are replaced. Row order and
    repeated rows do not matter: each row is judged alone.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "clean_text", "lost", "kept"]
    words, lines, good, line_chars = [unused_name(docs, name) for name in ("_words", "_lines", "_good", "_line_chars")]
    rows = docs.drop(*[c for c in docs.columns if c.lower() in added and c.lower() != text.lower()])
    rows = rows.withColumns({
        words: split_words(F.col(text)),
        lines: F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    rows = rows.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.concat_ws("", words)).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col(words), window),
        good: F.filter(outside_menus(F.col(lines)), lambda x: failing_rule(x).isNull()),
        line_chars: F.length(F.concat_ws("", lines)),
    })
    rows = rows.withColumns({
        "base_failed": (F.col("n_words") < min_words)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated),
        "clean_text": F.concat_ws("\n", good),
        "lost": F.when(F.col(line_chars) > 0,
                       1 - F.length(F.concat_ws("", good)) / F.col(line_chars)).otherwise(F.lit(0.0)),
    })
    return (rows.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))
            .drop(words, lines, good, line_chars))
