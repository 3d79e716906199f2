"""Stop words for several languages. They are frequent in prose but rare in menus and lists."""

STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he in is it not of on or she that the their they this "
    "to was we were which will with you",
    "de": "als am auch auf aus bei das dem den der des die ein eine einen er es für hat im in ist mit nach nicht "
    "sich sie sind und von war wie wird zu",
    "fr": "à au aux avec ce dans de des du elle en est et il la le les mais ne nous on ou par pas plus pour que qui "
    "se son sont sur un une",
    "es": "a al como con de del el en es esta ha la las lo los más no o para pero por que se sin su sus un una y",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
