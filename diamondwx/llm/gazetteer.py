"""Public number plans and name lists by which personal data can be told from look-alikes."""

from __future__ import annotations

#: Generic top-level domains in common use; besides, every country has one of two letters.
GENERIC_DOMAINS = (
    "academy agency app art asia biz blog business cat center cloud club co com company consulting coop design dev "
    "digital edu email energy expert finance foundation global gov group health host info institute int jobs law life "
    "live ltd media mil mobi museum name net network news online org page partners post pro school services shop site "
    "social software solutions space store studio support systems team tech technology tel today tools top travel "
    "university web website wiki work world xyz zone"
).split()
#: Top-level names reserved for tests and documentation (RFC 2606), and for local networks.
RESERVED_DOMAINS = "example internal invalid lan local localdomain localhost test".split()
#: File endings that follow an @ in names of scaled images, packages and styles.
FILE_ENDINGS = "css gif htm html jpeg jpg js json pdf php png svg txt webp xml zip".split()

#: Addresses that belong to no single host on the internet (IANA special-purpose registry), as
#: beginnings: this network, private, shared, loopback, link-local, documentation, benchmarks,
#: multicast and reserved.
SPECIAL_ADDRESSES = (
    r"0\.",
    r"10\.",
    r"100\.(?:6[4-9]|[7-9][0-9]|1[01][0-9]|12[0-7])\.",
    r"127\.",
    r"169\.254\.",
    r"172\.(?:1[6-9]|2[0-9]|3[01])\.",
    r"192\.0\.[02]\.",
    r"192\.168\.",
    r"198\.1[89]\.",
    r"198\.51\.100\.",
    r"203\.0\.113\.",
    r"(?:22[4-9]|23[0-9]|24[0-9]|25[0-5])\.",
)

#: Card issuers: how their numbers begin, and how many digits follow.
CARD_ISSUERS = {
    "Visa": r"4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})",
    "Mastercard": r"5[1-5][0-9]{14}|(?:222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720)[0-9]{12}",
    "American Express": r"3[47][0-9]{13}",
    "Diners Club": r"(?:30[0-5]|3095|36|38|39)[0-9]{10,16}",
    "Discover": r"(?:6011|64[4-9]|65)[0-9]{12,16}",
    "JCB": r"35(?:2[89]|[3-8][0-9])[0-9]{12,15}",
    "UnionPay": r"62[0-9]{14,17}",
    "Maestro": r"(?:50|5[6-9]|6[0-9])[0-9]{10,17}",
}

#: Assigned country calling codes (ITU E.164), by their first digits.
CALLING_CODES = (
    "1",
    "20",
    "21[1-368]",
    "2[2-46][0-9]",
    "25[0-8]",
    "27",
    "29[017-9]",
    "3[0-469]",
    "35[0-9]",
    "37[0-9]",
    "38[0-35-79]",
    "4[013-9]",
    "42[013]",
    "5[1-8]",
    "5[09][0-9]",
    "6[0-6]",
    "67[02-9]",
    "68[0-35-9]",
    "69[0-2]",
    "7",
    "8[1246]",
    "80[08]",
    "85[02356]",
    "87[08]",
    "88[0-368]",
    "9[0-58]",
    "96[0-8]",
    "97[0-79]",
    "99[2-68]",
)


def _any(patterns) -> str:
    return f"(?:{'|'.join(patterns)})"


#: What listed values look like, and values that the lists rule out. Cards and phone numbers are
#: matched without separators; a national phone number begins with a trunk 0, or has an area code.
LISTED = {
    "email": rf"(?i)[^a-z0-9-](?:[a-z]{{2}}|{_any(GENERIC_DOMAINS)})$",
    "ip": rf"^(?!{_any(SPECIAL_ADDRESSES)})",
    "card": f"^{_any(CARD_ISSUERS.values())}$",
    "phone": rf"^(?:(?:[+]|00){_any(CALLING_CODES)}[0-9]{{6,}}|0[1-9][0-9]{{7,9}}|1?[2-9][0-9]{{2}}[2-9][0-9]{{6}})$",
}
RULED_OUT = {
    "email": rf"(?i)[^a-z0-9-]{_any(RESERVED_DOMAINS + FILE_ENDINGS)}$",
    "ip": f"^{_any(SPECIAL_ADDRESSES)}",
    "card": f"^(?!{_any(CARD_ISSUERS.values())}$)",
    "phone": rf"^(?:[+]|00)(?!{_any(CALLING_CODES)})",
}
