"""Synonym dictionaries used when cleaning raw text.

Lookups are made on ``upper(trim(value))``.  Each canonical value also
matches itself.
"""

# Nationality code -> accepted spellings.
NATIONALITY_ALIASES = {
    "AU": ["AU", "AUS", "AUSTRALIA", "AUST"],
    "CN": ["CN", "CHN", "CHINA", "PRC"],
    "NZ": ["NZ", "NZL", "NEW ZEALAND"],
    "US": ["US", "USA", "UNITED STATES", "UNITED STATES OF AMERICA"],
    "GB": ["GB", "GBR", "UK", "UNITED KINGDOM", "ENGLAND", "BRITAIN"],
    "KR": ["KR", "KOR", "KOREA", "SOUTH KOREA"],
    "IN": ["IN", "IND", "INDIA"],
    "JP": ["JP", "JPN", "JAPAN"],
    "PH": ["PH", "PHL", "PHILIPPINES", "PHILIPINES"],
    "CA": ["CA", "CAN", "CANADA"],
    "SG": ["SG", "SGP", "SINGAPORE"],
    "TH": ["TH", "THA", "THAILAND"],
}

# Product category -> accepted spellings.
CATEGORY_ALIASES = {
    "LIQUOR": ["LIQUOR", "SPIRITS", "ALCOHOL", "WINE", "BEER"],
    "CONFECTIONERY": ["CONFECTIONERY", "CHOCOLATE", "SWEETS", "CANDY"],
    "COSMETICS": ["COSMETICS", "SKINCARE", "SKIN CARE", "BEAUTY", "FRAGRANCE", "PERFUME"],
    "SOUVENIR": ["SOUVENIR", "SOUVENIRS", "GIFT", "GIFTS"],
    "APPAREL": ["APPAREL", "CLOTHING", "CLOTHES", "FASHION"],
    "JEWELLERY": ["JEWELLERY", "JEWELRY", "ACCESSORIES"],
    "HONEY": ["HONEY", "MANUKA"],
    "TEA": ["TEA", "TEAS", "HERBAL TEA"],
    "INDIGENOUS": ["INDIGENOUS", "ABORIGINAL"],
}

# Payment group -> accepted spellings.  NULL also maps to UNKNOWN.
PAYMENT_GROUPS = {
    "CARD": ["CREDIT/DEBIT CARD", "CREDIT CARD", "DEBIT CARD", "VISA", "MASTERCARD", "AMEX", "CC"],
    "CASH": ["CASH"],
    "DIGITAL_WALLET": ["ALIPAY", "WECHAT PAY", "DIGITAL WALLET", "APPLE PAY", "GOOGLE PAY", "SAMSUNG PAY"],
    "UNKNOWN": ["UNKNOWN"],
}

# Wallet spelling -> provider name; any other method has no provider.
WALLET_PROVIDERS = {
    "DIGITAL WALLET": "OTHER",
    "ALIPAY": "ALIPAY",
    "WECHAT PAY": "WECHAT_PAY",
    "APPLE PAY": "APPLE_PAY",
    "GOOGLE PAY": "GOOGLE_PAY",
    "SAMSUNG PAY": "SAMSUNG_PAY",
}


def invert(groups: dict[str, list[str]]) -> dict[str, str]:
    """Turn ``{canonical: [spellings]}`` into ``{spelling: canonical}``."""
    return {spelling: canonical for canonical, spellings in groups.items() for spelling in spellings}
