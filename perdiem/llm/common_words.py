"""Common stop words, which are frequent in prose but rare in lists and menus."""

# Articles, prepositions, conjunctions, pronouns and auxiliary verbs, by language.
COMMON_WORDS_BY_LANGUAGE = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a an and are as be by for from had has have in is it of on that the this to was with",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "pt": "a ao as com da das de do dos e em na no não o os para por que um uma",
}

COMMON_WORDS = tuple(sorted(set(" ".join(COMMON_WORDS_BY_LANGUAGE.values()).split())))
