"""Languages of many scripts, told apart from one sentence of each."""

from __future__ import annotations

from cinelake.llm.language import UNKNOWN, CrossParser

# Everyday sentences written for the test: a sample, and another to recognise.
SENTENCES = {
    "en": ("The children are playing with the old dog in the garden.", "The dog is in the old garden"),
    "ru": ("Дети играют со старой собакой в большом саду.", "Собака играет в саду"),
    "el": ("Τα παιδιά παίζουν με τον σκύλο στον κήπο.", "Ο σκύλος είναι στον κήπο"),
    "hi": ("बच्चे बगीचे में बूढ़े कुत्ते के साथ खेल रहे हैं।", "कुत्ता बगीचे में है"),
    "bn": ("শিশুরা বাগানে বুড়ো কুকুরের সাথে খেলছে।", "কুকুর বাগানে আছে"),
    "zh": ("孩子们在花园里和老狗一起玩耍。", "老狗在花园里"),
    "ja": ("子供たちは庭で年老いた犬と遊んでいます。", "犬は庭で遊んでいます"),
    "ko": ("아이들이 정원에서 늙은 개와 놀고 있습니다.", "개가 정원에서 놀고 있습니다"),
    "ar": ("الأطفال يلعبون مع الكلب العجوز في الحديقة.", "الكلب في الحديقة"),
    "he": ("הילדים משחקים עם הכלב הזקן בגינה.", "הכלב משחק בגינה"),
    "th": ("เด็ก ๆ กำลังเล่นกับสุนัขแก่ในสวน", "สุนัขอยู่ในสวน"),
    "ta": ("குழந்தைகள் தோட்டத்தில் நாயுடன் விளையாடுகிறார்கள்.", "நாய் தோட்டத்தில் உள்ளது"),
    "ka": ("ბავშვები ბაღში მოხუც ძაღლთან თამაშობენ.", "ძაღლი ბაღში თამაშობს"),
    "hy": ("Երեխաները այգում խաղում են ծեր շան հետ։", "Շունը այգում է"),
}


def test_one_sentence_of_fourteen_languages():
    parser = CrossParser({lang: sample for lang, (sample, _) in SENTENCES.items()})
    found, scores, _ = parser.predict([text for _, text in SENTENCES.values()])
    assert found == list(SENTENCES)
    assert all(0 < s <= 1 for s in scores)
    assert parser.predict(["123 !?", "", "́"])[0] == [UNKNOWN] * 3


def test_phrases_equal_plain_cross_parsing():
    # More letters than a table is wide, some of them in one language only.
    wide = "".join(chr(0x4E00 + n * n % 301) for n in range(900))
    samples = {"a": wide, "b": "abracadabra " + wide[:40]}
    texts = [wide[50:90] + "abra" + wide[5:20], "abracadxabra " + wide[300:340] + "語", "zz"]
    phrases, _, _ = CrossParser(samples).phrases(texts)
    for lang, row in zip("ab", phrases):
        for text, got in zip(texts, row):
            held, count = "", 0
            for c in text:
                if held + c in samples[lang]:
                    held += c
                    continue
                count += bool(held)
                held = c if c in samples[lang] else ""
                count += not held
            assert got == count + bool(held)
