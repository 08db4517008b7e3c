"""Random text generators for synthetic test languages."""

SYLLABLES = {
    "north": "sk va ld ur th ei gr om fj ø".split(),
    "south": "la mi co ra ne ti so bu ña í".split(),
    "east": "да ко ли мы ст ра не во зу ж".split(),
}


def words(rng, num_words, language="north"):
    """Generate a list of random words of two to four syllables."""
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def text(rng, num_words, language="north"):
    """Generate a string of ``num_words`` space-separated random words."""
    return " ".join(words(rng, num_words, language))
