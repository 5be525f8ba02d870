"""Seed lexicon for the abuse grammar before any training on labels, in English, German, French and Spanish."""

from clinisort.llm.abuse_grammar import (
    INSULT,
    INTENT,
    NEGATION,
    PAUSE,
    QUOTE,
    REPORT,
    TARGET,
    VIOLENCE,
)

_WORDS_BY_CLASS = {
    INSULT: """
        asshole bastard bitch clown clowns cretin disgusting dumb dumbass fool fools idiot idiotic idiots imbecile jerk
        loser losers moron moronic morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch dummkopf trottel versager
        abruti connard crétin imbécile ordure salaud
        estúpido gilipollas idiota imbécil pendejo
    """,
    VIOLENCE: """
        hurt kill murder punch shoot stab strangle
        erschießen töten umbringen
        frapper poignarder tuer
        apuñalar matar mataré
    """,
    INTENT: "going gonna ll shall will  werde werden  allons vais  vamos voy",
    TARGET: "he her him she them they you your yourself  dich dir du euch  te toi tu vous  eres tú usted",
    NEGATION: "'t ’t never no nobody not  kein keine nicht nie  jamais pas  jamás nunca",
    REPORT: """
        alleged called calling claimed quoted reported said says told wrote
        nannte sagte schrieb  dit traité écrit  dijo escribió llamó
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ( ) but aber mais pero",
}
WORD_CLASSES = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}
