"""Ordered keyword rules and the classifier that applies them.

A rule set is data: an ordered list of ``(label, keywords)`` and a default. The
classifier upper-cases the text once and tests plain substrings (not words, and
``%`` is literal, so ``contains`` is used rather than ``LIKE``). The first rule
with any matching keyword wins; null or unmatched text gets the default. The
whole rule set compiles to one ``CASE WHEN`` chain that stays JVM-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[tuple[str, tuple[str, ...]], ...]
    default: str | None
    upper: bool = True

    def labels(self) -> list[str]:
        out = [label for label, _ in self.rules]
        if self.default is not None:
            out.append(self.default)
        return out


def classify(text: Column | str, rules: RuleSet) -> Column:
    """Label ``text`` with the first matching rule of ``rules``."""
    text = F.col(text) if isinstance(text, str) else text
    probe = F.upper(text) if rules.upper else F.lower(text)
    expr = None
    for label, keywords in rules.rules:
        cond = None
        for kw in keywords:
            hit = probe.contains(F.lit(kw))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    default = F.lit(rules.default).cast("string")
    # A null text fails every contains() test and falls through to the default.
    return expr.otherwise(default)


# Campaign labels of the warehouse build, in priority order.
CAMPAIGN = RuleSet("campaign", (
    ("Promotional Sale", ("SALE", "% OFF")),
    ("Eid Collection", ("EID",)),
    ("Ramadan Edit", ("RAMADAN", "RAMAZAN")),
    ("Summer Lawn", ("SUMMER", "LAWN")),
    ("Winter Collection", ("WINTER", "KHADDAR")),
    ("Ready to Wear", ("PRET", "READY TO WEAR")),
    ("Unstitched Collection", ("UNSTITCHED",)),
), "Core Brand Campaign")

# Longer campaign labels of the enrichment for Facebook posts; Spring on its own.
CAMPAIGN_FB_EXT = RuleSet("campaign_fb_ext", (
    ("Promotional Sale", ("SALE", "% OFF", "REDUCTION", "CLEARANCE")),
    ("Eid Collection", ("EID",)),
    ("Ramadan Edit", ("RAMADAN", "RAMAZAN")),
    ("Summer Lawn", ("SUMMER", "LAWN")),
    ("Spring Collection", ("SPRING",)),
    ("Winter Collection", ("WINTER", "KHADDAR", "VELVET", "LINEN")),
    ("Ready to Wear / Pret", ("PRET", "READY TO WEAR", "FUSION")),
    ("Unstitched Collection", ("UNSTITCHED",)),
), "Core Collection / Brand Campaign")

# Longer campaign labels of the enrichment for Instagram caption and hashtags;
# Spring merged with Summer, Formals added. SS’26 uses U+2019, SS'26 the ASCII quote.
CAMPAIGN_IG_EXT = RuleSet("campaign_ig_ext", (
    ("Promotional Sale", ("SALE", "% OFF", "REDUCTION", "CLEARANCE")),
    ("Eid Collection", ("EID", "EIDMUBARAK")),
    ("Ramadan Edit", ("RAMADAN", "RAMAZAN", "IFTAR", "IFTAARI")),
    ("Spring/Summer Collection", ("SUMMER", "LAWN", "SS’26", "SS'26", "SPRING")),
    ("Winter Collection", ("WINTER", "KHADDAR", "VELVET", "LINEN")),
    ("Formals / Luxury", ("FORMAL", "KHAAS", "CHIFFON")),
    ("Ready to Wear / Pret", ("PRET", "READY TO WEAR", "FUSION")),
    ("Unstitched Collection", ("UNSTITCHED", "CHIKANKARI")),
), "Core Collection / Brand Campaign")

# Customer intent of comments used by the star schema.
INTENT = RuleSet("intent", (
    ("Brand Reply", ("THANK YOU FOR REACHING", "INBOX US")),
    ("Customer Complaint", ("FRAUD", "WORST", "SCAM", "LATE", "DELIVERY", "SHIPMENT", "REFUND")),
    ("Sales Inquiry", ("PRICE", "HOW MUCH", "ORDER", "LINK", "DM")),
    ("Restock Request", ("RESTOCK", "SOLD OUT", "AVAILABLE")),
    ("Positive Engagement", ("BEAUTIFUL", "LOVE", "NICE")),
), "General Comment")

# Longer intent labels of the enrichment, with spam and emoji cues.
# The emoji are U+1F60D, U+2764 U+FE0F (a bare U+2764 does not match) and U+1F525.
INTENT_EXT = RuleSet("intent_ext", (
    ("Brand Reply", ("THANK YOU FOR REACHING", "APOLOGIES", "HERE IS THE LINK", "INBOX US")),
    ("Customer Complaint / Escalation", ("DONT ORDER", "MONTH", "FRAUD", "WORST", "SCAM",
                                         "DEFECTED", "LATE", "NOT RECEIVED")),
    ("Sales Lead / Inquiry", ("PRICE", "PP", "HOW MUCH", "ORDER", "LINK", "CODE")),
    ("Restock Request", ("RESTOCK", "SOLD OUT", "AVAILABLE")),
    ("Spam / Bot", ("QURAN", "AC SERVICE", "FOLLOW MY PAGE", "VINES.STORE")),
    ("Positive Engagement", ("BEAUTIFUL", "NICE", "AWESOME", "LOVE",
                             "\U0001F60D", "❤️", "\U0001F525")),
), "General Comment")

# Post type from the lower-cased URL; no default, so other URLs get null.
POST_TYPE = RuleSet("post_type", (
    ("post", ("post",)),
    ("reel", ("reel",)),
), None, upper=False)

PRESETS = {r.name: r for r in (CAMPAIGN, CAMPAIGN_FB_EXT, CAMPAIGN_IG_EXT, INTENT, INTENT_EXT, POST_TYPE)}


def classify_campaign(text: Column | str) -> Column:
    return classify(text, CAMPAIGN)


def classify_campaign_fb_ext(text: Column | str) -> Column:
    return classify(text, CAMPAIGN_FB_EXT)


def classify_campaign_ig_ext(text: Column | str) -> Column:
    return classify(text, CAMPAIGN_IG_EXT)


def classify_intent(text: Column | str) -> Column:
    return classify(text, INTENT)


def classify_intent_ext(text: Column | str) -> Column:
    return classify(text, INTENT_EXT)


def classify_post_type(url: Column | str) -> Column:
    return classify(url, POST_TYPE)


def ig_text(caption: Column | str = "caption", hashtags: Column | str = "hashtags") -> Column:
    """Instagram campaign text: caption + ' ' + hashtags, a null part read as ''."""
    cap = F.col(caption) if isinstance(caption, str) else caption
    tags = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    return F.concat(F.coalesce(cap, F.lit("")), F.lit(" "), F.coalesce(tags, F.lit("")))
