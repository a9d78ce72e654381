"""Personal data replaced by keyed surrogates of the same kind and format, with DataFrame operations only.

The same value gets the same surrogate everywhere, so references between and within documents survive.
Different values keep different surrogates: a table of all distinct values is checked for surrogates that
two values share or that are themselves values of the corpus, and those are drawn anew until none is left.
Names are found after a form of address, and then wherever they or parts of them stand in the same text. Each part
has its own surrogate, so short and full forms of a name agree. Initials and words like "van" stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import read_documents, saved

# Names stand after one of these forms of address; they tell the gender.
MALE_ADDRESS, FEMALE_ADDRESS = "Mr|Herr|Señor|Monsieur|Господин", "Mrs|Ms|Frau|Señora|Madame|Госпожа"
_ADDRESS = rf"\b(?:{MALE_ADDRESS}|{FEMALE_ADDRESS})\.? (?:Prof\.? )?(?:Dr\.? )?"
_PART = rf"(?!(?:{MALE_ADDRESS}|{FEMALE_ADDRESS}|Dr|Prof)[ .])(?:\p{{Lu}}['’])?(?:\p{{Lu}}\p{{Ll}}+)+(?:-(?:\p{{Lu}}\p{{Ll}}+)+)*"
_BETWEEN = r"(?:\p{Lu}\. ?|(?:van|von|de|del|della|di|da|dos|du) (?:(?:der|den|la|las|los|le) )?)*"
_NAME = rf"{_BETWEEN}{_PART}(?: {_BETWEEN}{_PART}){{0,4}}"
_PHONES = [
    r"(?<![\d(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\d(])\+[1-9](?:[ .()/-]{0,2}\d){7,14}(?!\d)",  # any grouping after a country code
    r"(?<![\d.,(+-])0\d{2,4}(?: ?[/-] ?| )\d{3,4}(?:[ -]?\d{2,5}){1,2}(?!\d)",
    r"(?<![\d.,(+-])0\d(?:[ .]\d{2}){4}(?!\d)",
]
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "card": r"(?<![\d-])(?:\d{4}[ -]?){3}\d{4}(?![\d-])",
    "phone": "|".join(_PHONES),
    "id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"(?<={_ADDRESS}){_NAME}",
}
ENTITY = "|".join(KINDS.values())
# A text without any of these holds no entity.
_HINT = rf"[0-9@]|\b(?:{MALE_ADDRESS}|{FEMALE_ADDRESS})\b"

GIVEN_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Noah Oscar Paul Simon Victor".split(),
    ("latin", "female"): "Alice Bella Clara Diana Emma Flora Helen Irene Julia Laura Maria Nora Olivia Paula Sofia Vera".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий".split(),
    ("cyrillic", "female"): "Алла Белла Вера Галина Дарья Ева Ирина Кира Лидия Мария Нина Ольга Полина Рита Софья Юлия".split(),
}
FAMILY_SYLLABLES = {"latin": "ba den fer gal hol kin lor mar nes pol rad sen tor vel win zan".split(),
                    "cyrillic": "ба ден фер гал хол кин лор мар нес пол рад сен тор вел вин зан".split()}


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _pick(values: Column, seed: Column, at) -> Column:
    return F.element_at(values, (F.pmod(F.xxhash64(seed, at), F.size(values)) + 1).cast("int"))


def _same_form(value: Column, seed: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Digits and letters drawn anew one by one; capitals stay capitals, all else stays as it is."""
    small, large, digits = _texts(list(letters)), _texts(list(letters.upper())), _texts(list("0123456789"))

    def draw(c: Column, i: Column) -> Column:
        return (F.when(c.rlike(r"\d"), _pick(digits, seed, i)).when(c.rlike(r"\p{Lu}"), _pick(large, seed, i))
                .when(c.rlike(r"\p{L}"), _pick(small, seed, i)).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _person(value: Column, gender: Column, seed: Column, attempt: Column) -> Column:
    """A given name of the same gender for a part that has one, else a made-up family name, in the same script.

    Names get longer with each attempt, so that there are enough for any number of people.
    """
    def named(script: str) -> Column:
        syllables = _texts(FAMILY_SYLLABLES[script])
        family = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: _pick(syllables, seed, i)), ""))
        more = F.transform(F.filter(F.sequence(F.lit(0), attempt * 2), lambda i: i > 0), lambda i: _pick(syllables, seed, i))
        given = F.when(gender == "male", _pick(_texts(GIVEN_NAMES[script, "male"]), seed, F.lit("given"))) \
            .otherwise(_pick(_texts(GIVEN_NAMES[script, "female"]), seed, F.lit("given")))
        return F.when(gender.isNotNull(), F.concat(given, F.array_join(more, ""))).otherwise(family)
    return F.when(value.rlike(r"\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin"))


def surrogate(kind: Column, value: Column, gender: Column, key: str, attempt: Column) -> Column:
    """The keyed replacement of one value; another ``attempt`` gives another one."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), gender, value), 256)
    # A mailbox name grows by a letter with each attempt: the short ones may all be in use.
    name, domain = F.concat(F.substring_index(value, "@", 1), F.repeat(F.lit("a"), attempt)), F.substring_index(value, "@", -1)
    octets = F.transform(F.split(value, r"\."), lambda _, i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
    head = F.regexp_extract(value, r"^\+\d{1,3}", 0)  # a country code stays
    return (F.when(kind == "email", F.concat(_same_form(name, seed), F.lit("@"), _same_form(F.substring_index(domain, ".", 1), F.sha2(seed, 256)),
                                             F.lit("."), F.regexp_replace(domain, r"^[^.]*\.", "")))
            .when(kind == "address", F.array_join(octets, "."))
            .when(kind == "secret", F.when(value.rlike("[A-F]"), F.upper(_same_form_hex(value, seed))).otherwise(_same_form_hex(value, seed)))
            .when(kind == "phone", F.concat(head, _same_form(F.regexp_replace(value, r"^\+\d{1,3}", ""), seed)))
            .when(kind == "person", _person(value, gender, seed, attempt))
            .otherwise(_same_form(value, seed)))


def _same_form_hex(value: Column, seed: Column) -> Column:
    digits = _texts(list("0123456789abcdef"))
    return F.array_join(F.transform(F.split(value, ""), lambda _, i: _pick(digits, seed, i)), "")


def _kind_of(value: Column) -> Column:
    found = None
    for kind, pattern in KINDS.items():
        if kind != "person":
            whole = value.rlike(f"^(?:{pattern})$")
            found = F.when(whole, kind) if found is None else found.when(whole, kind)
    return found.otherwise("person")


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``value`` (with ``gender`` for persons), all different and none of them a value.

    Values whose surrogate is taken draw again; the first by order keeps it. A few rounds settle all.
    """
    columns = (F.col("kind"), F.col("value"), F.col("gender"))
    values = (values.groupBy("value").agg(F.min("gender").alias("gender")).withColumn("kind", _kind_of(F.col("value")))
              .withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate(*columns, key, F.lit(0))))
    while True:
        table = saved(values, "surrogates")
        taken = table.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        place = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "value"))
        checked = (table.join(taken, "surrogate", "left").withColumn("clash", F.col("real").isNotNull() | (place > 1)).drop("real"))
        if checked.where("clash").isEmpty():
            return table.select("value", "surrogate")
        attempt = F.col("attempt") + F.col("clash").cast("int")
        values = (checked.withColumn("attempt", attempt)
                  .withColumn("surrogate", F.when(F.col("clash"), surrogate(*columns, key, F.col("attempt"))).otherwise(F.col("surrogate")))
                  .select("value", "gender", "kind", "attempt", "surrogate"))


def _name_parts(text: Column) -> Column:
    """``value`` and ``gender`` (NULL for family names) of each part of the names after a form of address."""
    def parts(addressed: Column) -> Column:
        words = F.filter(F.split(F.regexp_replace(addressed, f"^{_ADDRESS}", ""), "[ .]"), lambda w: w.rlike(r"^\p{Lu}.*\p{Ll}"))
        gender = F.when(addressed.rlike(rf"^(?:{FEMALE_ADDRESS})[ .]"), "female").otherwise("male")
        return F.transform(words, lambda w, i: F.struct(w.alias("value"), F.when(i < F.size(words) - 1, gender).alias("gender")))
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_ADDRESS + _NAME), F.lit(0)), parts))


def _entity_with(names: Column) -> Column:
    """The pattern of all entities and of the given names (separated by "|") in any sequence."""
    start, end = r"(?<![\p{L}\p{N}])(?:", r")(?![\p{L}\p{N}])"
    return F.when(names != "", F.concat(F.lit(f"{ENTITY}|{start}"), names, F.lit(f"{end}(?: (?:"), names, F.lit(f"{end})*"))).otherwise(F.lit(ENTITY))


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the private data of every whole text replaced, and ``n_entities``, the number of places.

    Texts without private data (also NULL and empty ones) come back unchanged with 0 places. Other columns
    stay; one named ``n_entities`` is replaced. ``key`` must be secret: with it surrogates can be linked to
    guessed values.
    """
    text = F.col("text")
    named = docs.drop("n_entities").withColumn("_parts", F.when(text.rlike(_ADDRESS), _name_parts(text)))
    named = named.withColumn("_names", F.coalesce(F.array_join(F.array_distinct("_parts.value"), "|"), F.lit("")))
    entity = _entity_with(F.col("_names"))
    found = named.withColumn("_found", F.when(text.rlike(_HINT), F.regexp_extract_all(text, entity, F.lit(0))))
    places = F.coalesce(F.size("_found"), F.lit(0))
    places = F.when(places > 0, places).otherwise(0)
    clean = found.where(places == 0).select(*docs.drop("n_entities").columns, F.lit(0).alias("n_entities"))
    holding = found.where(places > 0).withColumn("_text_key", F.xxhash64("text"))

    # Rows of one text share its key, so copies are looked up once; a key shared by two texts merges their tables, which is harmless.
    others = F.filter("_found", lambda v: v.rlike("[0-9@]") | ~v.rlike(r"\p{Lu}.*\p{Ll}"))
    others = F.transform(others, lambda v: F.struct(v.alias("value"), F.lit(None).cast("string").alias("gender")))
    values = F.array_distinct(F.when(F.col("_parts").isNull(), others).otherwise(F.concat("_parts", others)))
    held = saved(holding.select("_text_key", F.explode(values).alias("held")).select("_text_key", "held.value", "held.gender").distinct(), "private-values")
    table = surrogate_table(held, key)
    maps = (held.select("_text_key", "value").distinct().join(table, "value").groupBy("_text_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_surrogates")))

    def replacement(value: Column) -> Column:  # names part by part
        pieces = F.split(value, r"(?<=[ .])|(?=[ .])")
        return F.coalesce(F.element_at("_surrogates", value), F.array_join(F.transform(pieces, lambda p: F.coalesce(F.element_at("_surrogates", p), p)), ""))

    between = F.split(text, entity, -1)
    joined = F.transform(between, lambda part, i: F.when(i == 0, part).otherwise(F.concat(replacement(F.get("_found", i - 1)), part)))
    replaced = holding.join(maps, "_text_key", "left").withColumn("_surrogates", F.coalesce("_surrogates", F.create_map().cast("map<string,string>"))).withColumn("n_entities", F.size("_found")).withColumn("text", F.array_join(joined, ""))
    return clean.unionByName(replaced.select(*clean.columns))


def run_replace_private(spark: SparkSession, folder: str, key: str = "example key") -> DataFrame:
    """Every document's text with surrogates for private data."""
    return replace_private(read_documents(spark, folder).select("doc_id", "text"), key)
