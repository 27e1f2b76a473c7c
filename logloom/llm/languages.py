"""Function words that tell the language of a text."""

from __future__ import annotations

# Frequent words of each language that the others hardly use.
LANGUAGE_WORDS = {
    "en": "the of and to in is that it was for on are with as at be this have from or by not",
    "de": "der die und das ist von den mit dem ein eine nicht zu im auf für sich des als auch",
    "fr": "le les et des du est dans une un qui que pour au sur pas par ce il elle plus",
    "es": "el los y las del por con que una se no su para es al lo como más pero sus",
}
# Number of the language of each function word, from 1.
LANGUAGE_OF = {word.encode(): i for i, words in enumerate(LANGUAGE_WORDS.values(), 1)
             for word in words.split()}
