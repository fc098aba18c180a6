"""Canonical profession keys for free-text vacancy titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobfeed.functions.text import fold_title

# Words that qualify a job rather than name it: seniority levels and work
# modes, in English and Russian, as they appear in lower-cased titles.
QUALIFIER_WORDS = [
    "junior", "middle", "senior", "lead", "principal", "head", "chief", "intern", "trainee",
    "remote", "hybrid", "office", "fulltime", "parttime",
    "младший", "старший", "ведущий", "главный", "стажер", "стажёр", "руководитель",
    "удаленно", "удалённо", "удаленная", "гибрид", "офис", "в", "на", "команду", "команда",
]

# Words for the same kind of work, each with the word that stands for all of them.
SAME_WORK = {
    "developer": "разработчик", "programmer": "разработчик", "программист": "разработчик",
    "engineer": "инженер", "analyst": "аналитик", "tester": "тестировщик", "accountant": "бухгалтер",
    "manager": "менеджер", "данных": "data",
}


def profession_key(title: Column | str) -> Column:
    """Folded title without bracketed remarks, team, qualifiers and punctuation, words sorted.

    ``+`` and ``#`` stay part of words so that ``c++`` and ``c#`` survive.
    English and Russian names of the same work become one word.  A title made
    of qualifiers alone keeps them, and one without any word is its own key.
    """
    t = fold_title(title)
    t = F.regexp_replace(t, r"\([^)]*\)|\[[^\]]*\]", " ")
    t = F.regexp_replace(t, r" в (\S+ )?команду( .*)?$", " ")
    t = F.regexp_replace(t, r"[^\p{L}\p{Nd}+#]+", " ")
    words = F.filter(F.split(t, " "), lambda w: w != "")
    work = F.filter(words, lambda w: ~w.isin(QUALIFIER_WORDS))
    same = F.create_map(*[F.lit(w) for pair in SAME_WORK.items() for w in pair])
    named = F.transform(F.when(F.size(work) > 0, work).otherwise(words), lambda w: F.coalesce(same[w], w))
    key = F.array_join(F.array_sort(F.array_distinct(named)), " ")
    return F.when(key == "", fold_title(title)).otherwise(key)
