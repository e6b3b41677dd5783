"""License scans: ordered signature rules over whole texts, behind a keyword filter.

Each rule is a regular expression with a keyword and a priority. One expression
made of all rules tells which texts are looked at, and only the rules whose
notice form and keyword the text holds are run. A match that lies inside a longer one, or inside an equal
one of a rule listed earlier, is dropped: "GNU Lesser General Public License
v2.1" is one detection, not four.

Phrases are matched as words in a row instead, whatever stands between the
words, and always count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# label, keyword that a text must hold, name as a regular expression; more specific names first
LICENSE_NAMES = (
    ("agpl-3", "affero", r"(?:gnu\s+)?affero\s+general\s+public\s+licen[sc]e,?\s+(?:version\s+|v)?3(?:\.0)?"),
    ("agpl", "affero", r"(?:gnu\s+)?affero\s+general\s+public\s+licen[sc]e"),
    ("agpl-3", "agpl", r"agpl[\s-]?v?3(?:\.0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu\s+)?lesser\s+general\s+public\s+licen[sc]e,?\s+(?:version\s+|v)?2\.1"),
    ("lgpl-3", "lesser", r"(?:gnu\s+)?lesser\s+general\s+public\s+licen[sc]e,?\s+(?:version\s+|v)?3(?:\.0)?"),
    ("lgpl-2", "library", r"(?:gnu\s+)?library\s+general\s+public\s+licen[sc]e,?\s+(?:version\s+|v)?2(?:\.0)?"),
    ("lgpl", "lesser", r"(?:gnu\s+)?lesser\s+general\s+public\s+licen[sc]e"),
    ("lgpl-2.1", "lgpl", r"lgpl[\s-]?v?2\.1"),
    ("lgpl-3", "lgpl", r"lgpl[\s-]?v?3(?:\.0)?"),
    ("gpl-2", "general", r"(?:gnu\s+)?general\s+public\s+licen[sc]e,?\s+(?:version\s+|v)?2(?:\.0)?"),
    ("gpl-3", "general", r"(?:gnu\s+)?general\s+public\s+licen[sc]e,?\s+(?:version\s+|v)?3(?:\.0)?"),
    ("gpl", "general", r"(?:gnu\s+)?general\s+public\s+licen[sc]e"),
    ("gpl-2", "gpl", r"gpl[\s-]?v?2(?:\.0)?"),
    ("gpl-3", "gpl", r"gpl[\s-]?v?3(?:\.0)?"),
    ("agpl", "agpl", r"agpl"),
    ("lgpl", "lgpl", r"lgpl"),
    ("gpl", "gpl", r"gpl"),
    ("gfdl", "documentation", r"(?:gnu\s+)?free\s+documentation\s+licen[sc]e"),
    ("apache-2", "apache", r"apache\s+(?:software\s+)?licen[sc]e,?(?:\s+|-)(?:version\s+|v\.?\s*)?2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache\s+(?:software\s+)?licen[sc]e,?(?:\s+|-)(?:version\s+|v\.?\s*)?1\.1"),
    ("apache-2", "apache", r"apache(?:\s+software)?,?[\s-]+(?:version\s+|v)?2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache(?:\s+software)?,?[\s-]+(?:version\s+|v)?1\.1"),
    ("apache", "apache", r"apache\s+(?:software\s+)?licen[sc]e"),
    ("mit", "mit", r"(?:the\s+)?mit(?:[\s/-]x11)?\s+licen[sc]e"),
    ("mit-0", "mit-0", r"mit-0"),
    ("mit", "mit", r"mit"),
    ("x11", "x11", r"x11\s+licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:bsd[\s-]2[\s-]clause|(?:simplified|2-clause|freebsd)\s+bsd)(?:\s+licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd[\s-]3[\s-]clause|(?:modified|new|revised|3-clause)\s+bsd)(?:\s+licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd[\s-]4[\s-]clause|(?:original|4-clause)\s+bsd)(?:\s+licen[sc]e)?"),
    ("0bsd", "bsd", r"(?:0bsd|zero[\s-]clause\s+bsd)(?:\s+licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?:[\s-]style)?\s+licen[sc]e"),
    ("isc", "isc", r"isc\s+licen[sc]e"),
    ("mpl-2", "mozilla", r"mozilla\s+public\s+licen[sc]e,?\s+(?:version\s+|v\.?\s*)?2(?:\.0)?"),
    ("mpl-1.1", "mozilla", r"mozilla\s+public\s+licen[sc]e,?\s+(?:version\s+|v\.?\s*)?1\.1"),
    ("mpl", "mozilla", r"mozilla\s+public\s+licen[sc]e"),
    ("mpl-2", "mpl", r"mpl[\s-]?v?2(?:\.0)?"),
    ("epl-2", "eclipse", r"eclipse\s+public\s+licen[sc]e,?\s*(?:-\s*)?(?:version\s+|v\.?\s*)?2(?:\.0)?"),
    ("epl-1", "eclipse", r"eclipse\s+public\s+licen[sc]e,?\s*(?:-\s*)?(?:version\s+|v\.?\s*)?1(?:\.0)?"),
    ("epl", "eclipse", r"eclipse\s+public\s+licen[sc]e"),
    ("cddl-1", "common", r"common\s+development\s+and\s+distribution\s+licen[sc]e"),
    ("cpl-1", "common", r"common\s+public\s+licen[sc]e"),
    ("eupl", "european", r"european\s+union\s+public\s+licen[sc]e"),
    ("artistic-2", "artistic", r"artistic\s+licen[sc]e,?\s+(?:version\s+|v)?2(?:\.0)?"),
    ("artistic", "artistic", r"artistic\s+licen[sc]e"),
    ("boost-1", "boost", r"boost\s+software\s+licen[sc]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)?\s+licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the\s+)?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("psf-2", "python", r"python\s+software\s+foundation\s+licen[sc]e"),
    ("psf-2", "psf", r"psf\s+licen[sc]e"),
    ("php-3", "php", r"php\s+licen[sc]e"),
    ("ofl-1.1", "open", r"(?:sil\s+)?open\s+font\s+licen[sc]e"),
    ("odbl-1", "open", r"open\s+database\s+licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql\s+licen[sc]e"),
    ("openssl", "openssl", r"openssl\s+licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft\s+public\s+licen[sc]e"),
    ("cc0", "cc0", r"cc0(?:[\s-]1\.0)?"),
    ("cc0", "universal", r"creative\s+commons\s+(?:cc0|zero)(?:\s+1\.0)?\s+universal"),
    ("cc-by-nc-nd", "cc", r"cc[\s-]by[\s-]nc[\s-]nd(?:[\s-][1-4]\.0)?"),
    ("cc-by-nc-sa", "cc", r"cc[\s-]by[\s-]nc[\s-]sa(?:[\s-][1-4]\.0)?"),
    ("cc-by-nc", "cc", r"cc[\s-]by[\s-]nc(?:[\s-][1-4]\.0)?"),
    ("cc-by-nd", "cc", r"cc[\s-]by[\s-]nd(?:[\s-][1-4]\.0)?"),
    ("cc-by-sa", "cc", r"cc[\s-]by[\s-]sa(?:[\s-][1-4]\.0)?"),
    ("cc-by", "cc", r"cc[\s-]by(?:[\s-][1-4]\.0)?"),
    ("cc-by-nc-nd", "creative", r"creative\s+commons\s+attribution[\s-]+non-?commercial[\s-]+no-?deriv(?:ative|ative\s+work)?s"),
    ("cc-by-nc-sa", "creative", r"creative\s+commons\s+attribution[\s-]+non-?commercial[\s-]+share-?alike"),
    ("cc-by-nc", "creative", r"creative\s+commons\s+attribution[\s-]+non-?commercial"),
    ("cc-by-nd", "creative", r"creative\s+commons\s+attribution[\s-]+no-?deriv(?:ative|ative\s+work)?s"),
    ("cc-by-sa", "creative", r"creative\s+commons\s+attribution[\s-]+share-?alike"),
    ("cc-by", "creative", r"creative\s+commons\s+attribution"),
    ("public-domain", "domain", r"(?:in\s+|into\s+|to\s+)?the\s+public\s+domain"),
)
TERMS = r"the\s+terms\s+(?:and\s+conditions\s+)?of\s+(?:the\s+)?"
# how a text refers to a license, with the confidence that it is licensed so; %(name)s is a name, and
# %(full)s one that says "license", as forms need that would otherwise match any mention of MIT
NOTICE_FORMS = (
    (r"spdx-license-identifier:\s*%(name)s", 1.0),
    (rf"(?:licen[sc]ed|released|distributed|published|available|dedicated)\s+(?:under|to|in|into)\s+(?:{TERMS}|terms\s+of\s+(?:the\s+)?|the\s+)?%(name)s(?:\s+licen[sc]e)?", 0.95),
    (rf"licen[sc]e:\s*(?:{TERMS}|the\s+)?%(name)s", 0.9),
    (rf"(?:subject\s+to|governed\s+by|under|see)\s+{TERMS}%(name)s(?:\s+licen[sc]e)?", 0.9),
    (r"(?:subject\s+to|governed\s+by|under|see)\s+(?:the\s+)?%(full)s", 0.8),
    # a title: alone on its line but for a date or a short name in brackets, or right before the copyright
    (r"^[ \t*#/=]*(?:the\s+)?%(full)s(?:,?\s+(?:\d+\s+)?[a-z]+\s+\d{4})?(?=(?:[ \t]*\([^)\n]{1,40}\))?[ \t*#/=:]*(?:$|copyright\b))", 0.9),
)
PUBLISHED = r"\s+as\s+published\s+by\s+the\s+free\s+software\s+foundation[;,:]?\s+(?:either\s+)?version\s+"
GRANTED = r"permission\s+is\s+hereby\s+granted,\s+free\s+of\s+charge"
# label, keyword, confidence and expression of standard headers and of sentences that only one license has
SENTENCES = (
    # with what leads up to the name, so that the same notice without its version lies inside
    *((f"{label}-{version}", word, 0.95, rf"(?:(?:(?:licen[sc]ed|released|distributed|published|available)\s+)?under\s+{TERMS})?(?:gnu\s+)?{word}\s+general\s+public\s+licen[sc]e{PUBLISHED}{version.replace('.', '[.]')}(?:\.0)?")
      for label, word, versions in (("agpl", "affero", "3"), ("lgpl", "lesser", "2.1 3"), ("lgpl", "library", "2"), ("gpl", "gnu", "2 3")) for version in versions.split()),
    ("apache-2", "apache", 0.95, r"apache\.org/licenses/license-2\.0"),
    ("mit", "permission", 0.95, rf"{GRANTED},\s+to\s+any\s+person\s+obtaining\s+a\s+copy"),
    ("boost-1", "permission", 0.95, rf"{GRANTED},\s+to\s+any\s+person\s+or\s+organization\s+obtaining\s+a\s+copy"),
    ("mit", "permission", 0.8, GRANTED),
    ("bsd-4-clause", "advertising", 0.95, r"all\s+advertising\s+materials\s+mentioning\s+features\s+or\s+use\s+of\s+this\s+software"),
    ("bsd-3-clause", "neither", 0.9, r"neither\s+the\s+names?\s+of\s+[^.]{1,200}?\s+may\s+be\s+used\s+to\s+endorse\s+or\s+promote\s+products"),
    ("bsd", "redistribution", 0.95, r"redistribution\s+and\s+use\s+in\s+source\s+and\s+binary\s+forms"),
    ("0bsd", "permission", 0.95, r"permission\s+to\s+use,\s+copy,\s+modify,?\s+and(?:/or)?\s+distribute\s+this\s+software\s+for\s+any\s+purpose\s+with\s+or\s+without\s+fee\s+is\s+hereby\s+granted(?=\.)"),
    ("isc", "permission", 0.95, r"permission\s+to\s+use,\s+copy,\s+modify,?\s+and(?:/or)?\s+distribute\s+this\s+software\s+for\s+any\s+purpose\s+with\s+or\s+without\s+fee\s+is\s+hereby\s+granted"),
    ("zlib", "provided", 0.9, r"this\s+software\s+is\s+provided\s+\W?as-is\W?,\s+without\s+any\s+express\s+or\s+implied\s+warranty"),
    ("unlicense", "unencumbered", 0.95, r"this\s+is\s+free\s+and\s+unencumbered\s+software\s+released\s+into\s+the\s+public\s+domain"),
)
# the first letters of all forms and sentences but titles: most words are passed over by them
FIRST_LETTERS = "adglnprstu"
# white space, and the comment marks that begin the lines of a source file's header
GAP = r"\s[\s*#/%>-]*"
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
# letters and digits of ASCII and everything beyond ASCII
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _full(name: str) -> str:
    """The name with the word license, which is added to names that can stand without it."""
    return name if "licen" in name.replace(r"(?:\s+licen[sc]e)?", "") else rf"(?:{name})\s+licen[sc]e"


def _in_form(form: str, names: list[str]) -> str:
    return form.replace("%(name)s", f"(?:{'|'.join(names)})").replace("%(full)s", f"(?:{'|'.join(map(_full, names))})")


def _expression(parts: list[str]) -> str:
    """Matches where one of the parts does, from the start of a word or, for titles, of a line."""
    titles = [part for part in parts if part.startswith("^")]
    inner = [part for part in parts if part not in titles]
    both = [*titles, *[rf"\b(?=[{FIRST_LETTERS}])(?:{'|'.join(inner)})"] * bool(inner)]
    return rf"(?im)(?:{'|'.join(both)})\b".replace(r"\s+", GAP)


def form_expressions() -> list[str]:
    """For each notice form, and last for the sentences, what matches wherever one of its rules does."""
    names = [name for _, _, name in LICENSE_NAMES]
    return [*(_in_form(form, names) for form, _ in NOTICE_FORMS), "(?:" + "|".join(sentence for *_, sentence in SENTENCES) + ")"]


def signature_rules() -> list[tuple[int, int, str, str, float, str]]:
    """(priority, form, label, keyword, confidence, regular expression) of every name in every notice form, and of every sentence."""
    rules = [(k, label, key, sure, _in_form(form, [name])) for k, (form, sure) in enumerate(NOTICE_FORMS) for label, key, name in LICENSE_NAMES]
    rules += [(len(NOTICE_FORMS), *sentence) for sentence in SENTENCES]
    return [(i, *rule, _expression([regex])) for i, (*rule, regex) in enumerate(rules)]


def _rules_of_forms(text: Column) -> Column:
    """The rules, as an array, of each notice form that the text has with some name."""
    names = ("priority", "label", "key", "sure", "regex")
    found = []
    for k, form in enumerate(form_expressions()):
        rules = [(i, *rule) for i, own, *rule in signature_rules() if own == k]
        found.append(F.when(text.rlike(_expression([form])), F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, rule, strict=True)]) for rule in rules])))
    return F.flatten(F.array_compact(F.array(*found)))


def _matches(text: Column, rule: Column) -> Column:
    """Spans (start, end, rule) of every match, from the lengths of the matches and of what stands before them."""
    # \G: go on where the last match ended, so that the rest of a text is read once only
    whole = F.concat(F.lit(r"\G([\s\S]*?)("), rule["regex"], F.lit(")"))
    steps = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"), F.regexp_extract_all(text, whole, F.lit(2)).alias("hit"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,priority:int,label:string,sure:double>>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["sure"].alias("sure"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(steps, empty, step)["spans"]


def _outermost(spans: Column) -> Column:
    """Spans by start, without those contained in a longer one or in an equal one of higher priority."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("before"), s["priority"].alias("priority"), s["label"].alias("label"), s["sure"].alias("sure"))))
    none = F.struct(F.lit(0).alias("reach"), F.array().cast("array<struct<start:int,end:int,label:string,sure:double>>").alias("kept"))

    def step(done: Column, s: Column) -> Column:
        span = F.struct(s["start"].alias("start"), (-s["before"]).alias("end"), s["label"].alias("label"), s["sure"].alias("sure"))
        kept = F.when(-s["before"] <= done["reach"], done["kept"]).otherwise(F.concat(done["kept"], F.array(span)))
        return F.struct(F.greatest(done["reach"], -s["before"]).alias("reach"), kept.alias("kept"))

    return F.aggregate(ordered, none, step)["kept"]


def _phrase_places(words: Column, phrase: str) -> Column:
    """Word numbers at which all words of the phrase stand in a row."""
    wanted = phrase.split()
    starts = F.sequence(F.lit(0), F.size(words) - len(wanted))

    def here(i: Column) -> Column:
        found = words[i] == wanted[0]
        for k, word in enumerate(wanted[1:], 1):
            found = found & (words[i + k] == word)
        return found

    return F.when(F.size(words) >= len(wanted), F.filter(starts, here)).otherwise(F.array().cast("array<int>"))


def _phrase_hits(words: Column, phrase: str, label: str) -> Column:
    return F.transform(_phrase_places(words, phrase), lambda i: F.struct(i.cast("long").alias("word"), F.lit(label).alias("label")))


def scan_licenses(documents: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """Add to documents(text): n_words, detections (spans of characters with label and
    confidence) and phrase_hits (word number and label of each phrase found).

    A null or empty text has no words and no detections. Repeated license lines
    are all reported.
    """
    text = F.coalesce("text", F.lit(""))
    licensing = F.when(text.rlike(_expression(form_expressions())) | text.rlike("(?i)" + "|".join(r"\P{Alnum}+".join(p.split()) for p, _ in phrases)), text).otherwise("")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = documents.withColumns({"n_words": F.regexp_count(text, F.lit(WORD)).cast("long"), "_text": licensing}) \
        .withColumn("_words", F.regexp_extract_all(F.translate("_text", capitals, capitals.lower()), F.lit(WORD), F.lit(0)))
    rules = F.filter(_rules_of_forms(F.col("_text")), lambda r: F.contains(F.lower("_text"), r["key"]) & F.regexp_like("_text", r["regex"]))
    spans = F.flatten(F.transform(rules, lambda r: _matches(F.col("_text"), r)))
    hits = [_phrase_hits(F.col("_words"), phrase, label) for phrase, label in phrases]
    return found.withColumns({"detections": _outermost(spans), "phrase_hits": F.concat(*hits)}).drop("_text", "_words")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document, with the places of three fixed phrases."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    places = F.transform("phrase_hits", lambda h: h["word"])
    base = F.array_sort(F.array_distinct(F.transform("phrase_hits", lambda h: h["label"])))
    every = F.array_sort(F.array_union(base, F.transform("detections", lambda d: d["label"])))
    surest = F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size("phrase_hits").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        F.array_join(base, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
                        F.greatest(surest, F.when(F.size("phrase_hits") > 0, 0.8).otherwise(0.0)).alias("score"))
