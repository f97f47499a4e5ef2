"""Judges web addresses by site rules and by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over an address.  A term
counts only where no letter or digit touches it, so "bet" is not found in "alphabet".  One strict
term rejects an address, and so do several different soft ones.  Site rules come first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Vocabulary:
    strict: tuple[str, ...]
    soft: tuple[str, ...]
    harmless: tuple[str, ...] = ()
    soft_limit: int = 2


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the addresses of ``host`` and its subdomains whose path starts with ``path``."""
    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def _words(*lines: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(" ".join(lines).split()))


# One of these alone rejects an address.
ADULT = _words(
    "adult adults adultvideo adultvideos bdsm blowjob blowjobs bukkake camgirl camgirls camsex creampie cuckold cumshot cumshots deepthroat dildo dildos escort escorts escortservice",
    "fetish fetishes gangbang gangbangs handjob hardcore-sex hentai hookers hotsex livesex masturbation milf milfs naked-girls nsfw nudes onlyfans-leaks orgasm orgasms orgy",
    "porn porno pornhub pornos pornographic pornography pornstar pornstars sexcam sexcams sexchat sexdating sexshop sextape sexting sexvideo sexvideos sexy-girls shemale shemales",
    "slut sluts softcore striptease strippers swingerclub threesome threesomes upskirt webcamsex xnxx xrated xvideos xxx xxxvideos",
    "erotik erotika erotisch fkk huren pornofilme sexfilme nackt nutten",  # German
    "baise branlette escorte escortes porno-gratuit putes salope salopes",  # French
    "culos follando mamadas pornografia prostitutas putas tetas",  # Spanish
    "buceta gostosas pornografico scopare zoccole puttane",  # Portuguese, Italian
    "seks sekswerk sikis porr knulla dupeczki cipki ruchanie",  # Dutch, Turkish, Swedish, Polish
    "порно секс эротика проститутки шлюхи 色情 成人 エロ アダルト 야동")  # Russian, Chinese, Japanese, Korean
GAMBLING = _words(
    "casino casinos gambling jackpots roulette sportsbook sportsbooks slotmachine slotmachines bookmaker bookmakers bookies baccarat",
    "spielautomaten spielothek sportwetten tragamonedas apuestas apostas scommesse tragaperras kasino kasyno kumarhane togel judi-online situs-judi казино 赌场 博彩 カジノ 카지노")
DRUGS_SOLD = _words("viagra cialis levitra kamagra sildenafil tadalafil xenical phentermine")
JUNK = _words("spam spammer spammers spamming malware phishing warez keygen keygens adserver adservers doubleclick clickbait popunder popunders")

# Harmless alone, so two different ones are needed.
OFFERS = _words(
    "bargain bargains bonus bonuses buy cash cashback cheap cheaper cheapest clearance coupon coupons deal deals discount discounts discounted free freebie freebies",
    "giveaway giveaways lowest offer offers prize prizes promo promos promotion promotions reward rewards sale sales voucher vouchers winner winners",
    "gratis kostenlos billig rabatt gutschein gewinn gewinnen gratuit gratuits promotions barato baratos descuento descuentos ofertas ganar gratuito sconto sconti offerte",
    "desconto descontos korting goedkoop darmowe tanie бесплатно скидки")
BETS = _words("bet bets bettor bettors betting blackjack bingo jackpot lottery lotteries lotto odds poker slot slots wager wagers wagering wetten wette pari paris-sportifs apuesta aposta ставки")
MONEY = _words(
    "loan loans lender lenders payday credit credits debt debts mortgage mortgages refinance insurance forex binary-options bitcoin crypto earn income rich millionaire",
    "kredit kredite darlehen pret prestamo prestamos emprestimo prestiti кредит займ")
ADS = _words(
    "ad ads adv advert adverts advertise advertising advertisement advertisements adclick adclicks affiliate affiliates affiliation banner banners beacon click clicks clicktrack",
    "pixel popup popups redirect redirects sponsor sponsored sponsors track tracker trackers tracking traffic werbung publicite publicidad pubblicita реклама")
MEETINGS = _words(
    "amateur amateurs babe babes bride brides cam cams dating erotic erotica hookup hookups horny hot kinky lingerie nude nudes nudity naked sex sexual sexy singles strip stripper teen teens topless webcam webcams",
    "chicas desnudas rencontre rencontres partnersuche знакомства")
REMEDIES = _words("diet diets pill pills pharmacy pharmacies meds prescription steroid steroids slimming weightloss supplement supplements apotheke farmacia pharmacie аптека")
FAKES = _words("replica replicas fake fakes counterfeit knockoff knockoffs crack cracked cracks hack hacks hacked nulled serial serials torrent torrents farm farms backlink backlinks essay essays seo followers likes")

# Phrases in which a term means something else; terms inside them do not count.
HARMLESS = _words(
    "adult-education adult-learning adult-learners adult-learner adult-literacy adult-school adult-social-care adult-nursing adult-care adult-autism adult-adhd young-adult young-adults",
    "adult-fiction adult-size adult-sizes adult-children adult-supervision adult-daycare ford-escort police-escort security-escort military-escort",
    "anti-phishing phishing-awareness phishing-protection phishing-prevention phishing-attack phishing-attacks phishing-email phishing-emails report-phishing anti-malware malware-removal",
    "malware-analysis malware-protection anti-spam spam-filter spam-filters spam-folder wire-strippers paint-strippers cable-strippers wax-strippers russian-roulette")

SPAM = Vocabulary(
    harmless=HARMLESS,
    strict=ADULT + GAMBLING + DRUGS_SOLD + JUNK,
    soft=tuple(w for w in dict.fromkeys(OFFERS + BETS + MONEY + ADS + MEETINGS + REMEDIES + FAKES) if w not in ADULT))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_url(url: Column, host: Column, path: Column, rules: Sequence[Rule] = (), vocabulary: Vocabulary = SPAM) -> Column:
    """struct(rule, verdict, strict_hits, soft_hits) of an address.

    ``verdict`` is allow or block: that of the longest rule that fits, else the vocabulary's.
    ``rule`` is that rule's text or null.  A null or empty address has no hits and is allowed.
    """
    hits = _counter(vocabulary)(url)
    fits = [(r, ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)) for r in sorted(rules, key=lambda r: -len(r.text))]
    rule = F.coalesce(*(F.when(fit, F.lit(r.text)) for r, fit in fits), F.lit(None).cast("string"))
    ruled = F.coalesce(*(F.when(fit, F.lit("allow" if r.allow else "block")) for r, fit in fits), F.lit(None).cast("string"))
    rejected = (hits["strict"] > 0) | (hits["soft"] >= vocabulary.soft_limit)
    return F.struct(rule.alias("rule"), F.coalesce(ruled, F.when(rejected, "block").otherwise("allow")).alias("verdict"),
                    hits["strict"].alias("strict_hits"), hits["soft"].alias("soft_hits"))


@lru_cache(maxsize=8)
def _automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, terms in (("soft", vocabulary.soft), ("strict", vocabulary.strict), ("harmless", vocabulary.harmless)):
        for term in terms:
            automaton.add_word(term.lower(), (kind, term.lower()))
    automaton.make_automaton()
    return automaton


def count_terms(url: str | None, vocabulary: Vocabulary) -> tuple[int, int]:
    """Different strict and soft terms that stand alone in ``url``, outside harmless phrases.

    Terms that begin with another one found, such as ``offers`` beside ``offer``, count with it.
    """
    text, found = (url or "").lower().replace("_", "-"), []
    for end, (kind, term) in _automaton(vocabulary).iter(text):
        start = end - len(term) + 1
        if not text[max(0, start - 1):start].isalnum() and not text[end + 1:end + 2].isalnum():
            found.append((kind, term, start, end))
    phrases = [(start, end) for kind, _, start, end in found if kind == "harmless"]
    counts = []
    for counted in ("strict", "soft"):
        terms = sorted({term for kind, term, a, b in found if kind == counted and not any(start <= a and b <= end for start, end in phrases)})
        families: list[str] = []
        for term in terms:
            if not families or not term.startswith(families[-1]):
                families.append(term)
        counts.append(len(families))
    return counts[0], counts[1]


def _counter(vocabulary: Vocabulary):
    @F.pandas_udf("strict int, soft int")
    def count(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(u, vocabulary) for u in urls], columns=["strict", "soft"])

    return count
