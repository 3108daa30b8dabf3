"""Replace personal data by surrogates that keep a text usable.

Every entity gets a surrogate of its own kind: an e-mail address for an e-mail
address, a phone number with the same punctuation, a woman's name in Cyrillic
for a woman's name in Cyrillic. Surrogates are drawn with a secret key. They are
assigned once for the whole corpus, so the same entity reads the same in every
document, however it is punctuated, and two entities never become one: a draw
that hits another surrogate or a real entity is repeated.

All steps are DataFrame operations.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import stage

#: Given names by gender and script; surrogates come from the same list.
GIVEN_NAMES = {
    "female latin": """Agnieszka Alice Amelia Amy Ana Andrea Angela Anita Anna Anne Barbara Beatriz Birgit Brenda Camille Carla Carmen
        Carol Caroline Catherine Cristina Claire Claudia Cynthia Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma Eva Fatima Fiona
        Francesca Giulia Greta Hannah Heidi Helen Ines Ingrid Isabel Isabella Jane Janet Jennifer Jessica Joanna Julia Julie Karen Katarzyna
        Katharina Katherine Kathleen Laura Lena Leonie Linda Lisa Lucia Lucy Margaret Maria Marta Martina Marie Mary Megan Melissa
        Mia Michelle Monica Nadia Nancy Natalie Nicole Nina Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renata Rosa
        Ruth Samantha Sandra Sara Sarah Sabine Sharon Silvia Sofia Sophia Sophie Stephanie Susan Susanne Teresa Ursula Valentina
        Vanessa Yasmin Zoe""".split(),
    "male latin": """Adam Ahmed Alan Albert Alejandro Alexander Ali Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernd Brian Carlos
        Charles Christopher Daniel David Dennis Diego Dieter Donald Edward Emil Eric Felix Fernando Francisco Frank François Gary
        George Giovanni Giuseppe Gregory Guillaume Hans Harry Heinrich Henry Hugo Ibrahim Jack Jacob Jakub James Jan Jason Javier Jean
        Jeffrey Jens John Jonas Jonathan Jorge Jose José Joseph Joshua Juan Julien Jürgen Karl Kenneth Kevin Klaus Lars Laurent Leon Louis
        Luca Luis Lukas Manuel Marc Marco Mark Martin Matthew Matthias Maximilian Michael Michel Miguel Mohamed Mohammed Nicholas
        Nicolas Oliver Omar Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Piotr Rafael Raj Ralph Richard Robert Roger Ronald Ryan
        Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Thomas Timothy Tobias Tomasz Walter William Wolfgang""".split(),
    "female cyrillic": """Александра Алина Алла Анастасия Анна Валентина Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена
        Елизавета Ирина Ксения Лариса Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Светлана София
        Татьяна Юлия""".split(),
    "male cyrillic": """Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав
        Геннадий Георгий Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел
        Пётр Роман Сергей Станислав Степан Фёдор Юрий""".split(),
}
#: For persons whose given name is in none of the lists.
NEUTRAL_NAMES = {"latin": "Alex Casey Jamie Kim Robin Sam".split(), "cyrillic": "Женя Саша Слава Шура".split()}
#: Sixteen syllables per script, from which surnames are built.
SYLLABLES = {
    "latin": "ba del fen gar hol kir lam mor nel pas rin sol tam ver wis zan".split(),
    "cyrillic": "ба вел гор дан жук зим кар лев мир нов пав рог сем тих фед чер".split(),
}

# Grouped by first letter, so that most words are ruled out by it.
_NAMES = "|".join(f"{letter}(?:{'|'.join(name[1:] for name in names)})" for letter, names in groupby(
    sorted({name for names in GIVEN_NAMES.values() for name in names}), key=lambda name: name[0]))
#: What announces a name, whatever the given name is.
_TITLES = ("Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Sir|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sra|Signor|Signora"
           "|[Гг]осподин|[Гг]оспожа|[Гг]-н|[Гг]-жа|[Mm]y name is")
_FAMILY = (r"(?:(?:[Vv]an|[Vv]on|[Dd]e|[Dd]el|[Dd]i|[Dd]a|[Dd]os|la|der|den) ){0,2}"
           r"(?:[OD]['’])?\p{Lu}[\p{L}-]{1,40}")
#: What counts as an entity, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?=[\d+(])(?<![\p{L}\d+])(?<!\d[.,/-])(?:"
             # +33 1 23 45 67 89, 0049 30 1234567
             r"(?=(?:\+|00)(?:[ ().-]{0,2}\d){8,15}(?!\d))(?:\+|00)\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}"
             # (212) 555-0123
             r"|\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\(\d{2,5}\)(?:[ .-]?\d{2}){3,4}"
             # 212-555-0123
             r"|(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}"
             # 06 12 34 56 78, 020 7946 0958, 030/12345678, but no dates
             r"|(?<!\d )(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))(?=0[1-9])(?:(?=0(?:[ ./-]?\d){8,11}(?!\d))0\d{1,4}(?:[ .-]\d{2,4}){2,4}"
             r"|0\d{1,4}[ /-]\d{6,8}|0\d{9,10}))(?!\d)(?![.,-]\d)",
    "card": r"(?<![\d+])\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "name": rf"(?=\p{{Lu}}|v[ao]n |d(?:[eai]|el|os) )(?<!\p{{L}})(?:(?<!S(?:an|anta|aint|t|t\.) )(?:{_NAMES})(?: (?:{_NAMES}|\p{{Lu}}\.))? {_FAMILY}"
            rf"|(?<= )(?<=(?<!\p{{L}})(?:{_TITLES})\.? )(?:(?:\p{{Lu}}\.|\p{{Lu}}[\p{{L}}-]{{1,40}}) )?{_FAMILY})",
}
ANY = "|".join(PATTERNS.values())


def _kind(mention: Column) -> Column:
    names = list(PATTERNS)
    kind = F.lit(names[-1])
    for name in reversed(names[:-1]):
        kind = F.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _family(name: Column) -> Column:
    return F.regexp_extract(name, rf"{_FAMILY}$", 0)


def _given(name: Column) -> Column:
    """The first given name, or an empty string: initials don't count."""
    return F.when(name == _family(name), "").otherwise(F.regexp_extract(name, r"^(\p{Lu}[\p{L}-]+) ", 1))


def _identity(kind: Column, mention: Column) -> Column:
    """What all spellings of one entity have in common."""
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(mention, r"\D", ""))
            .when(kind == "name", F.ltrim(F.concat_ws(" ", _given(mention), _family(mention)))).otherwise(F.lower(mention)))


def _with_families(found: Column) -> Column:
    """The pattern for a text in which ``found`` was found: a family name
    counts there also when it stands alone."""
    names = F.filter(found, lambda m: ~m.rlike(r"[@\d]"))
    families = F.sort_array(F.array_distinct(F.filter(F.transform(names, _family), lambda f: f != "")), asc=False)
    return F.when(F.size(families) > 0, F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join(families, "|"), F.lit(r")(?!\p{L})"))
                  ).otherwise(F.lit(ANY))


def _persons(mentions: DataFrame) -> DataFrame:
    """A family name alone means the person of that name mentioned last before
    it in the text, or else the first after it."""
    family = F.when(F.col("kind") == "name", _family(F.col("mention")))
    full = F.when((F.col("kind") == "name") & F.col("identity").contains(" ") & (F.col("identity") != F.col("family")), F.col("identity"))
    order = Window.partitionBy("text_key", "family").orderBy("at")
    person = F.coalesce(F.last("full", True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                        F.first("full", True).over(order.rowsBetween(0, Window.unboundedFollowing)), "identity")
    return (mentions.withColumn("family", family).withColumn("full", full)
            .withColumn("identity", person).drop("family", "full"))


def _digits(noise: Column, start: int, count: int) -> Column:
    """``count`` decimal digits (up to 12) from 15 hexadecimal ones."""
    number = F.conv(F.substring(noise, start, 15), 16, 10).cast("long") % 10 ** count
    return F.lpad(number.cast("string"), count, "0")


def _pick(options: list[str], noise: Column, start: int) -> Column:
    at = F.conv(F.substring(noise, start, 7), 16, 10).cast("int") % len(options)
    return F.element_at(F.array(*[F.lit(o) for o in options]), at + 1)


def _fill(pattern: Column, letters: Column) -> Column:
    """Replace each letter or digit of ``pattern`` by one of its kind, using
    one character of ``letters`` (hexadecimal) pair by pair."""
    def char(c: Column, i: Column) -> Column:
        value = F.conv(F.substring(letters, i * 2 % 126 + 1, F.lit(2)), 16, 10).cast("int")
        return (F.when(c.rlike("[a-z]"), F.char(value % 26 + 97))
                .when(c.rlike("[0-9]"), (value % 10).cast("string")).otherwise(c))
    return F.array_join(F.transform(F.split(pattern, ""), char), "")


def _draw(key: str, attempt: int) -> Column:
    """A surrogate identity for (kind, identity); later attempts draw anew."""
    seed = F.concat_ws("\0", F.lit(key), "kind", "identity", F.lit(str(attempt)))
    noise = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))
    octets = [(F.conv(F.substring(noise, 2 * i + 1, 2), 16, 10).cast("int") % 223 + 1).cast("string") for i in range(4)]
    local, domain = F.substring_index("identity", "@", 1), F.substring_index("identity", "@", -1)
    top = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    site = F.expr("substring(substring_index(identity, '@', -1), 1, length(substring_index(identity, '@', -1))"
                  " - length(substring_index(identity, '.', -1)) - 1)")
    # Short local parts have few surrogates, so each new attempt adds a letter.
    email = F.concat(_fill(F.concat(local, F.lit("a" * attempt)), noise), F.lit("@"), _fill(site, F.reverse(noise)), top)
    length = F.length("identity")
    # A phone number keeps its first digit, the country's or region's; a card its issuer's.
    number = F.concat(F.substring("identity", 1, 1), F.substring(
        F.concat(_digits(noise, 1, 12), _digits(noise, 20, 12)), F.lit(1), length - 1))
    given = F.substring_index("identity", " ", 1)
    family = {script: F.initcap(F.concat(*[_pick(syllables, noise, 10 + 7 * i) for i in range(min(3 + attempt, 12))]))
              for script, syllables in SYLLABLES.items()}
    cyrillic = F.col("identity").rlike(r"\p{IsCyrillic}")
    first = F.when(cyrillic, _pick(NEUTRAL_NAMES["cyrillic"], noise, 1)).otherwise(_pick(NEUTRAL_NAMES["latin"], noise, 1))
    for names in GIVEN_NAMES.values():
        first = F.when(given.isin(names), _pick(names, noise, 1)).otherwise(first)
    name = F.concat_ws(" ", F.when(F.col("identity") != _family(F.col("identity")), first),
                       F.when(cyrillic, family["cyrillic"]).otherwise(family["latin"]))
    return (F.when(F.col("kind") == "email", email).when(F.col("kind") == "ip", F.concat_ws(".", *octets))
            .when(F.col("kind") == "secret", F.substring(noise, F.lit(1), length))
            .when(F.col("kind") == "name", name).otherwise(number))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, identity, surrogate)`` for each distinct entity. No surrogate is
    used twice or equals an entity of the same kind. Of entities that draw the
    same one, the first in order keeps it and the others draw again."""
    entities = stage(entities.select("kind", "identity").distinct(), "entities")
    taken = entities.select("kind", F.col("identity").alias("surrogate"))
    done, waiting, attempt = None, entities, 0
    while not waiting.isEmpty():
        drawn = stage(waiting.withColumn("surrogate", _draw(key, attempt)), "drawn")
        free = (drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity"))
                .join(taken, ["kind", "surrogate"], "left_anti").select("kind", "identity", "surrogate"))
        won = stage(free, "surrogates")
        done = won if done is None else done.unionByName(won)
        taken = taken.unionByName(won.select("kind", "surrogate"))
        waiting = stage(waiting.join(won, ["kind", "identity"], "left_anti"), "waiting")
        attempt += 1
    return done if done is not None else entities.withColumn("surrogate", F.col("identity"))


def _as_written(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate with the punctuation or the capitals of this mention."""
    poured = F.aggregate(
        F.split(mention, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, c: F.when(c.rlike(r"\d"), F.struct(F.concat(s["text"], F.substring(surrogate, s["next"], F.lit(1))).alias("text"),
                                                     (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))["text"]
    capitals = (kind != "name") & (mention == F.upper(mention)) & (mention != F.lower(mention))
    alone = (kind == "name") & (_given(mention) == "")
    return F.when(kind.isin("phone", "card"), poured).when(alone, F.substring_index(surrogate, " ", -1)).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, n_replaced)`` for each row of ``docs``, with surrogates for
    e-mail and IP addresses, phone and card numbers, keys in hexadecimal and
    names of persons that start with a known given name or follow a title. Where
    the family name of such a person stands alone in the same text, it becomes
    the family name of the person's surrogate.

    Null and empty texts stay as they are, with 0 replaced; repeated rows are
    each returned; other columns are not read.
    """
    text = F.col(text_col)
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    # Equal texts have equal replacements and are worked out once.
    found = (docs.select("text_key", "text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"))
             .where(F.size("found") > 0).withColumn("pattern", _with_families(F.col("found")))
             .select("text_key", F.when(F.col("pattern") == ANY, F.col("found")).otherwise(
                 F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).alias("found"),
                 F.nullif("pattern", F.lit(ANY)).alias("pattern")).dropDuplicates(["text_key"]))
    mentions = stage(_persons(found.select("text_key", "pattern", F.posexplode("found").alias("at", "mention"))
                              .withColumn("kind", _kind(F.col("mention")))
                              .withColumn("identity", _identity(F.col("kind"), F.col("mention")))), "mentions")
    surrogates = assign_surrogates(mentions, key)
    written = _as_written(F.col("kind"), F.col("mention"), F.col("surrogate"))
    replaced = stage(mentions.join(surrogates, ["kind", "identity"]).groupBy("text_key")
                     .agg(F.sort_array(F.collect_list(F.struct("at", written.alias("text")))).alias("new"),
                          F.first("pattern").alias("pattern")), "replaced")
    pieces = F.transform(F.split("text", F.coalesce("pattern", F.lit(ANY)), -1), lambda piece, i: F.concat(
        piece, F.coalesce(F.get("new", i)["text"], F.lit(""))))
    # Merging keeps one plan, and even partitions, whatever share of texts changes.
    return docs.join(replaced.hint("merge"), "text_key", "left").select(
        F.col("id").alias(id_col), F.when(F.col("new").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias(text_col),
        F.coalesce(F.size("new"), F.lit(0)).alias("n_replaced"))


def private_documents(spark: SparkSession, folder: str, key: str = "change me") -> DataFrame:
    """All documents with surrogates for personal data. Set ``key`` to a secret."""
    return replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), key)
