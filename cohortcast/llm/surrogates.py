"""Replace personal data in texts with surrogates of the same kind.

E-mail addresses, telephone numbers, IPv4 addresses, payment cards and titled
names are found by pattern (cards also by their check digit). Each gets a
surrogate derived from a secret key, so the same person or number reads the
same wherever and however it is written, while the original can't be derived
from it. Surrogates belong to what is meant, i.e. the digits of a number, the
lower-case form of an address and the words of a name without its title, and
are laid into the spelling of each mention:

* digits stay digits and letters letters, in the case and between the
  separators of the original; a card number keeps its length and a valid check
  digit, a telephone number its country code, an address has four valid parts;
* a name word is replaced by one of the same script, and a given name by one of
  the gender that a title tells, in the same text or else in any other;
* the words of a name are replaced in its whole text, with or without a title.

Telephone numbers are found in international form and in the national forms of
English, German, French and Spanish texts. One written with its country code
and one without are two numbers.

Two originals must not share a surrogate, and no surrogate may be an original
found elsewhere in the corpus. All surrogates are checked for both and derived
anew, with a higher attempt, until there is no clash. Everything is built from
DataFrame functions. Only texts that mention someone are joined with their
replacements; the others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.session import checkpoint_root

#: Titles that tell a gender, and titles that do not, as patterns; a point after them may follow.
MALE = ("Mr", "Herr", "Monsieur", r"M\.", "Señor", "Sr", "господин", "κύριος")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Srta", "госпожа", "κυρία")
NEUTRAL = ("Dr", "Prof")

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\p{L}\d_.+-])[\p{L}\d_.+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++)++"
IP = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
#: What may stand between the digits of a telephone number, and a trunk zero that is not dialled from abroad.
GAP = r"[ \u00A0\u202F./-]"
NEXT = r"[ \u00A0\u202F()./-]{0,3}\d"
TRUNK = rf"(?:{GAP}?\(0\))?"
#: Numbers after + or 00: of known length in North America, France, Spain and Britain, else of any.
ABROAD = (
    rf"(?:1(?:{NEXT}){{10}}|3[34]{TRUNK}(?:{NEXT}){{9}}|44{TRUNK}(?:{NEXT}){{10}}"
    rf"|[1-9]\d{{0,2}}{GAP}?(?:\(\d{{1,5}}\){GAP}?)?\d(?:{GAP}?\d){{5,11}})(?!\d)"
)
DATE = r"\d\d[/.-]\d\d[/.-]\d{4}(?!\d)"
#: National numbers: three groups, five pairs, an area code with a zero, and nine digits without one.
HOME = (
    r"(?:1[ .-])?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    rf"|(?!{DATE})0[1-9](?:{GAP}?\d\d){{4}}(?!\d)"
    rf"|(?!{DATE})(?=\(?\d(?:[ /()-]{{0,2}}\d){{8,11}}(?!\d))(?:\(0\d{{1,5}}\) ?|0\d{{1,5}}[ /-])\d{{2,9}}(?:[ -]\d{{2,5}}){{0,3}}(?!\d)"
    r"|(?:[6-9]\d\d(?:(?:[ -]\d{3}){2}|(?:[ -]\d\d){3})|9\d[ -]\d{3}(?:[ -]\d\d){2})(?![ .,-]?\d)"
)
PHONE = rf"(?=[+(\d])(?<![\w+]|\d[.,/-])(?:(?:\+|00){ABROAD}|{HOME})"
#: Country codes, by which a number begins, or the zero of an area code.
CODE = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0)"
CARD = r"(?<![\w.@+-])(?!00)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|3[47]\d\d[ -]\d{6}[ -]\d{5}|\d{13,19})(?![\w@-])"
#: A capitalised word of two letters or more, without a possessive ending.
NAME_WORD = r"\p{Lu}(?=[\p{L}'’-])\p{L}*+(?:(?!['’][sS](?!\p{L}))['’-]\p{L}++)*+"
#: Words that begin a sentence after a name and do not belong to it.
NO_NAME = r"(?!(?:The|This|That|He|She|It|In|On|At|And|But|We|You|They|Der|Die|Das|Er|Sie|Es|Wir|Und|Ich|Les|Il|Elle|Et|El|Los|Las|Ella)(?!\p{L}))"
TITLES = rf"(?:(?:{'|'.join(MALE + FEMALE + NEUTRAL)})\.?\s)++(?:\p{{Lu}}\.\s?)*+"
PERSON = rf"(?<!\p{{L}}){TITLES}{NAME_WORD}(?:\s{NO_NAME}{NAME_WORD}){{0,2}}"
#: What every mention contains; spares most texts the full patterns.
HINT = rf"[0-9@]|(?:{'|'.join(MALE + FEMALE + NEUTRAL)})\.?\s"
MENTION = "|".join((EMAIL, IP, PHONE, CARD, PERSON))
#: Mentions and all words that may be names, for texts that name someone.
MENTION_OR_WORD = rf"{MENTION}|(?<!\p{{L}}){NAME_WORD}"

#: Syllables that name words are made of, by script, and endings by gender.
SYLLABLES = {
    "latin": ("ba", "co", "da", "fe", "go", "la", "ma", "ne", "pa", "ro", "sa", "te", "vi", "wa", "ha", "li"),
    "cyrillic": ("ба", "ко", "да", "фе", "го", "ла", "ма", "не", "па", "ро", "са", "те", "ви", "ва", "ха", "ли"),
    "greek": ("βα", "κο", "δα", "φε", "γο", "λα", "μα", "νε", "πα", "ρο", "σα", "τε", "βι", "ζα", "χα", "λι"),
}
ENDINGS = {
    "latin": {"male": "n", "female": "na", "any": "ris", "family": "der"},
    "cyrillic": {"male": "н", "female": "на", "any": "ли", "family": "дер"},
    "greek": {"male": "ς", "female": "να", "any": "λι", "family": "δης"},
}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """The sum that a payment card's check digit brings to a multiple of ten."""
    each = F.transform(F.reverse(F.split(digits, "(?!$)")), lambda c, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)
    ).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x)


def kind_of(mention: Column) -> Column:
    """email, ip, card, phone or person; null for a number that is no valid card."""
    digits = _digits(mention)
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(r"^\p{L}"), "person")
        .when(mention.rlike(rf"^{IP}$"), "ip")
        .when(mention.rlike(r"^(?:\+|00)"), "phone")
        .when(mention.rlike(rf"^(?:{CARD})$"), F.when(luhn_sum(digits) % 10 == 0, "card"))
        .otherwise("phone")
    )


def _drawn(digest: Column, i: Column, below: int) -> Column:
    """A number below ``below`` (at most 256) from the i-th pair of hexadecimal digits, which repeat after 32."""
    pair = F.substr(digest, (i % 32).cast("int") * 2 + 1, F.lit(2))
    return F.conv(pair, 16, 10).cast("int") % below


def scrambled(text: Column, digest: Column) -> Column:
    """Every digit and letter replaced by another of its kind; all else stays."""
    def one(c: Column, i: Column) -> Column:
        pick = lambda alphabet: F.substr(F.lit(alphabet), _drawn(digest, i, len(alphabet)) + 1, F.lit(1))
        return (
            F.when(c.rlike(r"\d"), pick("0123456789")).when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz")).otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, "(?!$)"), one), "")


def surrogate(kind: Column, original: Column, digest: Column, attempt: Column) -> Column:
    """The replacement of an original (see ``mention_parts``) under a keyed digest."""
    local, domain = F.substring_index(original, "@", 1), F.substring_index(original, ".", -1)
    longer = F.when(attempt > 0, F.concat(F.lit("."), F.substr(digest, F.lit(1), F.least(attempt + 3, F.lit(60))))).otherwise("")
    email = F.concat(scrambled(local, digest), longer, F.lit("@"), F.substr(digest, F.lit(40), F.lit(6)), F.lit(".example."), domain)
    ip = F.concat_ws(".", 240 + _drawn(digest, F.lit(0), 15), *[_drawn(digest, F.lit(i), 256) for i in (1, 2, 3)])
    country = F.regexp_extract(original, CODE, 0)
    phone = F.concat(country, scrambled(F.substr(original, F.length(country) + 1), digest))
    body = F.substr(original, F.lit(1), F.length(original) - 1)
    body = F.concat(F.substr(body, F.lit(1), F.lit(1)), scrambled(F.substr(body, F.lit(2)), digest))
    card = F.concat(body, ((10 - luhn_sum(F.concat(_digits(body), F.lit("0"))) % 10) % 10).cast("string"))
    out = F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", phone).when(kind == "card", card)
    for script, block in (("cyrillic", r"\p{IsCyrillic}"), ("greek", r"\p{IsGreek}"), ("latin", "")):
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        stem = F.array_join(F.transform(F.sequence(F.lit(1), 3 + attempt), lambda i: F.element_at(syllables, _drawn(digest, i, 16) + 1)), "")
        for role, ending in ENDINGS[script].items():
            out = out.when((kind == role) & original.rlike(block), F.concat(stem, F.lit(ending)))
    return out


def normalised(kind: Column, mention: Column) -> Column:
    """The same for all spellings of an address or a number."""
    phone = F.regexp_replace(F.regexp_replace(mention, r"\(0\)|[^\d+]", ""), "^00", "+")
    phone = F.regexp_replace(phone, r"^(?=1\d{10}$)", "+")
    return F.when(kind == "phone", phone).when(kind == "card", _digits(mention)).otherwise(F.lower(mention))


def mention_parts(mention: Column) -> Column:
    """The parts that get a surrogate each, as (kind, original, spelling): words of a name, else the mention itself."""
    kind = kind_of(mention)
    titles = F.regexp_extract(mention, f"^{TITLES}", 0)
    tells = lambda known: titles.rlike(rf"(?<!\p{{L}})(?:{'|'.join(known)})(?!\p{{L}})")
    role = F.when(tells(FEMALE), "female").when(tells(MALE), "male").otherwise("any")
    words = F.split(F.substr(mention, F.length(titles) + 1), r"\s")
    named = F.transform(words, lambda w, i: F.struct(
        F.when((i == 0) & (F.size(words) > 1), role).otherwise("family").alias("kind"), F.lower(w).alias("original"), w.alias("spelling")))
    itself = F.array(F.struct(kind.alias("kind"), normalised(kind, mention).alias("original"), mention.alias("spelling")))
    return F.when(kind == "person", named).when(kind.isNotNull(), itself)


def _cased(spelling: Column, name: Column) -> Column:
    return F.when(spelling == F.upper(spelling), F.upper(name)).otherwise(F.initcap(name))


def laid_out(kind: Column, spelling: Column, new: Column) -> Column:
    """A surrogate in the spelling of the part that it replaces: its case, or its separators and prefixes."""
    at = lambda text, i: F.substr(text, i.cast("int"), F.lit(1))
    email = F.array_join(F.transform(F.split(new, "(?!$)"), lambda c, i: F.when(
        (i + 1 < F.instr(spelling, "@")) & at(spelling, i + 1).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)), "")
    held = F.regexp_replace(F.regexp_replace(spelling, r"\(0\)", "(\1)"), "^00", "\2")  # digits that are no part of the number
    number = F.array_join(F.transform(F.split(held, "(?!$)"), lambda c, i: F.when(
        c.rlike(r"\d"), at(_digits(new), F.length(_digits(F.substr(held, F.lit(1), (i + 1).cast("int")))))).otherwise(c)), "")
    number = F.regexp_replace(F.regexp_replace(number, "\1", "0"), "\2", "00")
    return (
        F.when(kind == "email", email).when(kind.isin("phone", "card"), number).when(kind == "ip", new)
        .otherwise(_cased(spelling, new))
    )


def surrogate_table(parts: DataFrame, key: str) -> DataFrame:
    """(kind, original, surrogate) for distinct ``parts``, one to one within each kind.

    Of originals that clash, the first in order keeps its surrogate.
    """
    names = parts.select("kind", "original").distinct().withColumn("attempt", F.lit(0))
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.sha2(F.concat_ws("|", F.lit(key), "kind", "original", "attempt"), 256)), 256)
    while True:
        named = names.withColumn("surrogate", surrogate(F.col("kind"), F.col("original"), digest, F.col("attempt"))).checkpoint()
        firsts = named.groupBy("kind", "surrogate").agg(F.min("original").alias("first"), F.count("*").alias("sharing"))
        taken = named.select("kind", F.col("original").alias("surrogate"), F.lit(True).alias("real"))
        clashes = (
            firsts.join(taken, ["kind", "surrogate"], "left").where("sharing > 1 or real")
            .select("kind", "surrogate", F.when(~F.coalesce("real", F.lit(False)), F.col("first")).alias("keeps"))
        ).checkpoint()
        if clashes.isEmpty():
            return named.select("kind", "original", "surrogate")
        again = F.col("clash") & ~F.coalesce(F.col("original") == F.col("keeps"), F.lit(False))
        names = named.join(clashes.withColumn("clash", F.lit(True)), ["kind", "surrogate"], "left").select(
            "kind", "original", (F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int")).alias("attempt"))


def _with_genders(parts: DataFrame) -> DataFrame:
    """Give names without a telling title the gender that the same text tells of them."""
    told = F.min(F.when(F.col("kind").isin("male", "female"), F.col("kind"))).over(Window.partitionBy("row", "original"))
    return parts.withColumn("told", told).withColumn(
        "kind", F.when(F.col("kind") == "any", F.coalesce("told", "kind")).otherwise(F.col("kind"))).drop("told")


def _one_for_each_name(table: DataFrame) -> DataFrame:
    """Let given names of no known gender have the surrogate that they have with one, if there is any."""
    gendered = F.when(F.col("kind").isin("male", "female"), F.struct("kind", "surrogate"))
    told = F.min(gendered).over(Window.partitionBy("original"))["surrogate"]
    return table.withColumn("told", told).select(
        "kind", "original", F.when(F.col("kind") == "any", F.coalesce("told", "surrogate")).otherwise(F.col("surrogate")).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) with surrogates in its texts, and n_replaced, the mentions replaced.

    Each word of a name without a title counts as a mention. Null and empty
    texts stay as they are. Rows are rewritten one by one, so repeated rows
    stay equal. All columns are kept; one named n_replaced is replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_replaced")
    columns = docs.columns
    mentions = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)))
    found = (
        docs.select(F.xxhash64("doc_id", "text").alias("row"), F.explode(F.array_distinct(mentions)).alias("mention"))
        .distinct().withColumn("parts", mention_parts(F.col("mention"))).where("parts is not null").checkpoint()
    )
    parts = _with_genders(found.select("row", "mention", F.posexplode("parts").alias("at", "part")).select("row", "mention", "at", "part.*"))
    named = parts.join(_one_for_each_name(surrogate_table(parts, key)), ["kind", "original"])
    named = named.withColumn("new", laid_out(F.col("kind"), F.col("spelling"), F.col("surrogate")))
    is_name = F.col("kind").isin("male", "female", "any", "family")
    word = F.when(is_name, F.struct((F.col("kind") != "family").alias("given"), "original", "surrogate"))
    titles = F.when(F.max(is_name), F.regexp_extract("mention", f"^{TITLES}", 0)).otherwise("")
    replacements = (
        named.groupBy("row", "mention")
        .agg(F.concat(titles, F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "new"))), lambda x: x["new"]), " ")).alias("new"),
             F.collect_list(word).alias("names"))
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("new"),
                            F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"))
    )
    mentioning = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(MENTION), F.lit(False))
    naming = F.size("names") > 0
    every = F.when(naming, F.regexp_extract_all("text", F.lit(MENTION_OR_WORD), F.lit(0))).otherwise(mentions)
    plain = F.when(naming, F.split("text", MENTION_OR_WORD, -1)).otherwise(F.split("text", MENTION, -1))
    untitled = lambda m: _cased(m, F.get(F.filter("names", lambda n: n["original"] == F.lower(m)), F.lit(0))["surrogate"])
    new = F.transform(every, lambda m: F.coalesce(F.element_at("new", m), F.when(naming, untitled(m))))
    kept = F.transform(F.arrays_zip(every.alias("old"), new.alias("new")), lambda x: F.coalesce(x["new"], x["old"]))
    text = F.array_join(F.flatten(F.transform(F.arrays_zip(plain.alias("plain"), F.concat(kept, F.array(F.lit(""))).alias("new")), lambda x: F.array(x["plain"], x["new"]))), "")
    replaced = F.size(F.filter(new, lambda n: n.isNotNull()))
    changed = docs.where(mentioning).withColumn("row", F.xxhash64("doc_id", "text")).join(replacements, "row", "left")
    known = F.col("new").isNotNull()
    changed = changed.select(
        *[F.when(known, text).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in columns],
        F.when(known, replaced).otherwise(0).cast("long").alias("n_replaced"))
    return changed.union(docs.where(~mentioning).withColumn("n_replaced", F.lit(0).cast("long")))
