"""Stop word lists. A text's stop word ratio distinguishes prose from lists, menus and noise."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliary verbs of each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": "aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im "
    "in ist mit nach nicht oder sich sie sind und von war wie wir wird zu",
    "en": "a an and are as at be but by for from had has have he his i in is it not of on or she that the "
    "their they this to was we were which will with you",
    "es": "a al como con de del el en es esta este la las le lo los más no o para pero por que se su sus un "
    "una y",
    "fr": "à au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour "
    "que qui se son sont sur un une vous",
}

STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())
