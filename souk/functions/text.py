"""Text rules as native column expressions: category translation, comment labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese product category slugs and their English names, as the product
# export uses them (71 pairs; spellings such as ``home_confort`` are kept).
CATEGORY_TRANSLATION = (
    ("beleza_saude", "health_beauty"),
    ("informatica_acessorios", "computers_accessories"),
    ("automotivo", "auto"),
    ("cama_mesa_banho", "bed_bath_table"),
    ("moveis_decoracao", "furniture_decor"),
    ("esporte_lazer", "sports_leisure"),
    ("perfumaria", "perfumery"),
    ("utilidades_domesticas", "housewares"),
    ("telefonia", "telephony"),
    ("relogios_presentes", "watches_gifts"),
    ("alimentos_bebidas", "food_drink"),
    ("bebes", "baby"),
    ("papelaria", "stationery"),
    ("tablets_impressao_imagem", "tablets_printing_image"),
    ("brinquedos", "toys"),
    ("telefonia_fixa", "fixed_telephony"),
    ("ferramentas_jardim", "garden_tools"),
    ("fashion_bolsas_e_acessorios", "fashion_bags_accessories"),
    ("eletroportateis", "small_appliances"),
    ("consoles_games", "consoles_games"),
    ("audio", "audio"),
    ("fashion_calcados", "fashion_shoes"),
    ("cool_stuff", "cool_stuff"),
    ("malas_acessorios", "luggage_accessories"),
    ("climatizacao", "air_conditioning"),
    ("construcao_ferramentas_construcao", "construction_tools_construction"),
    ("moveis_cozinha_area_de_servico_jantar_e_jardim", "kitchen_dining_laundry_garden_furniture"),
    ("construcao_ferramentas_jardim", "construction_tools_garden"),
    ("fashion_roupa_masculina", "fashion_male_clothing"),
    ("pet_shop", "pet_shop"),
    ("moveis_escritorio", "office_furniture"),
    ("market_place", "market_place"),
    ("eletronicos", "electronics"),
    ("eletrodomesticos", "home_appliances"),
    ("artigos_de_festas", "party_supplies"),
    ("casa_conforto", "home_confort"),
    ("construcao_ferramentas_ferramentas", "construction_tools_tools"),
    ("agro_industria_e_comercio", "agro_industry_and_commerce"),
    ("moveis_colchao_e_estofado", "furniture_mattress_and_upholstery"),
    ("livros_tecnicos", "books_technical"),
    ("casa_construcao", "home_construction"),
    ("instrumentos_musicais", "musical_instruments"),
    ("moveis_sala", "furniture_living_room"),
    ("construcao_ferramentas_iluminacao", "construction_tools_lights"),
    ("industria_comercio_e_negocios", "industry_commerce_and_business"),
    ("alimentos", "food"),
    ("artes", "art"),
    ("moveis_quarto", "furniture_bedroom"),
    ("livros_interesse_geral", "books_general_interest"),
    ("construcao_ferramentas_seguranca", "construction_tools_safety"),
    ("fashion_underwear_e_moda_praia", "fashion_underwear_beach"),
    ("fashion_esporte", "fashion_sport"),
    ("sinalizacao_e_seguranca", "signaling_and_security"),
    ("pcs", "computers"),
    ("artigos_de_natal", "christmas_supplies"),
    ("fashion_roupa_feminina", "fashion_female_clothing"),
    ("eletrodomesticos_2", "home_appliances_2"),
    ("livros_importados", "books_imported"),
    ("bebidas", "drinks"),
    ("cine_foto", "cine_photo"),
    ("la_cuisine", "la_cuisine"),
    ("musica", "music"),
    ("casa_conforto_2", "home_comfort_2"),
    ("portateis_casa_forno_e_cafe", "small_appliances_home_oven_and_coffee"),
    ("cds_dvds_musicais", "cds_dvds_musicals"),
    ("dvds_blu_ray", "dvds_blu_ray"),
    ("flores", "flowers"),
    ("artes_e_artesanato", "arts_and_craftmanship"),
    ("fraldas_higiene", "diapers_and_hygiene"),
    ("fashion_roupa_infanto_juvenil", "fashion_childrens_clothes"),
    ("seguros_e_servicos", "security_and_services"),
)

# Review comment labels: the first label with a keyword that occurs anywhere in
# the lower-cased comment wins (keywords match inside words, too).
REVIEW_RULES = (
    ("Packaging", (
        "box", "bag", "inside", "packaging", "sealed", "wrapped",
        "bubble", "wrap", "seal", "crushed", "packaged", "came",
        "bubble wrap", "without packaging", "broken box", "crushed box",
    )),
    ("Price", (
        "money", "price", "worth", "value", "cost", "expensive",
        "paid", "buying", "overpriced", "cheap", "affordable",
        "waste of money", "not worth", "good price", "great value",
    )),
    ("Customer Service", (
        "service", "response", "exchange", "refund", "seller",
        "return", "contact", "waiting", "sent", "lannister",
        "customer", "store", "shop", "support", "ignored",
        "no reply", "no response", "unresolved", "resolved",
    )),
    ("Delivery", (
        "arrived", "delivery", "schedule", "ahead", "deadline",
        "delivered", "shipping", "date", "days", "dispatch",
        "fast delivery", "quick delivery", "late", "delayed",
        "not delivered", "still waiting", "never received",
        "tracking", "transit", "courier", "on time", "early",
    )),
    ("Product Quality", (
        "quality", "excellent", "good", "great", "loved",
        "beautiful", "expected", "liked", "perfect", "product",
        "works", "durable", "defective", "broken", "damaged",
        "fake", "original", "inferior", "poor quality", "well made",
        "not as described", "exactly as described", "sturdy", "flimsy",
    )),
)

# Label of a missing or blank comment, the placeholder the fill writes, and the
# label when no rule matches.
NO_COMMENT = "No Comment"
OTHER = "Other"

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def mapping_column(pairs: Iterable[tuple[str, str]]) -> Column:
    """A MAP literal built from ``(key, value)`` pairs."""
    flat = []
    for key, value in pairs:
        flat += [F.lit(key), F.lit(value)]
    return F.create_map(*flat)


def translate(col: Column | str, pairs: Iterable[tuple[str, str]] = CATEGORY_TRANSLATION) -> Column:
    """Replace a value by its mapped value on an exact, case-sensitive match.

    Values that are not keys, NULL included, pass through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_element_at(mapping_column(pairs), c), c)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


# Accented lower-case letters of Portuguese and their plain letters, pairwise.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"


def fold_name(col: Column | str) -> Column:
    """Compare-form of a place name: stripped, lower-cased, accents removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(strip_space(c)), ACCENTED, PLAIN)


def is_blank_comment(col: Column | str, placeholder: str = NO_COMMENT) -> Column:
    """True for NULL, blank text, or the placeholder in any case once stripped."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = strip_space(c)
    return c.isNull() | (stripped == "") | (F.lower(stripped) == placeholder.lower())


def contains_any(col: Column, words: Iterable[str]) -> Column:
    """True when any of ``words`` occurs as a substring of ``col``."""
    test = F.lit(False)
    for w in words:
        test = test | col.contains(w)
    return test


def classify(
    col: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = REVIEW_RULES,
    blank_label: str = NO_COMMENT,
    default_label: str = OTHER,
    lowered: Column | str | None = None,
) -> Column:
    """Label text by ordered keyword rules; the first matching rule wins.

    Blank text gets ``blank_label``; keywords are matched against the
    lower-cased text; text that matches no rule gets ``default_label``.
    ``lowered`` may name a column already holding ``lower(col)``: a CASE shares
    only what every branch evaluates, so without it the lower-casing can run
    once per keyword test.
    """
    c = F.col(col) if isinstance(col, str) else col
    if lowered is None:
        lowered = F.lower(c)
    elif isinstance(lowered, str):
        lowered = F.col(lowered)
    out = F.when(is_blank_comment(c, blank_label), F.lit(blank_label))
    for label, words in rules:
        out = out.when(contains_any(lowered, words), F.lit(label))
    return out.otherwise(F.lit(default_label))
