"""Declared schemas of the raw sources, as Spark DDL.

These are the layouts the club's exports land in. A scan casts every
declared column to its declared type, so a file with a drifting physical
type (an all-empty text column stored as float, say) still yields the
documented schema.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "court_usage": (
        "startdatum string, begintijd string, eindtijd string, uren double, opties decimal(38,0), "
        "banen string, inschrijver_persoon1 string, persoon2 string, persoon3 string, persoon4 string, "
        "type string, beschrijving string, week_year string, month_year string, year double, "
        "month double, day_of_week double, reserveringsdatum string, bevestiging string, "
        "annulering string, voornaam string, tussenvoegsel string, achternaam string, e_mail string, "
        "telefoonnummer string, sport string, persoon string, clublidnummer double, "
        "bondsnummer double, naam string, telefoonnummer_1 string, e_mail_1 string, bedrag_eur double, "
        "kortingsbedrag_giftcard double, kortingsbedrag_promotie double, "
        "kortingsbedrag_multitickets double, verwijscode double, kortingscode double, status string, "
        "boekingsbron string"
    ),
    "club_members": (
        "clublidnummer decimal(38,0), geboortedatum string, postcode string, woonplaats string, "
        "land string, labels string, rollen string, clublid string, bondslid string, lid_sinds string, "
        "geslacht string, actieve_lidmaatschap_pen string, actieve_lidmaatschap_pen_datum string, "
        "inactieve_lidmaatschap_pen string, inactieve_lidmaatschap_pen_datum string, "
        "actieve_product_en string, actieve_product_en_datum string, inactieve_product_en string, "
        "inactieve_product_en_datum string, extra_informatie double, opzegreden string, "
        "opzegreden_opmerking string, extern_id double, dienstenpunten_obv_selectie double, "
        "clubapp_login string, dienstenpunten_dit_seizoen decimal(38,0), "
        "tennis_speelsterkte_enkel double, tennis_speelsterkte_dubbel double, "
        "padel_speelsterkte double, tennis_rating_enkel string, tennis_rating_dubbel string, "
        "padel_rating string, keuze_lidmaatschap string, inschrijfformulier_club string, "
        "inschrijfformulier_zomer_challenge string, vrijwilligers string"
    ),
    "weather_data": (
        "name string, datetime string, temp double, feelslike double, dew double, humidity double, "
        "precip double, precipprob decimal(38,0), preciptype string, snow double, snowdepth double, "
        "windgust double, windspeed double, winddir double, sealevelpressure double, "
        "cloudcover double, visibility double, solarradiation double, solarenergy double, "
        "uvindex double, severerisk double, conditions string, icon string, stations string"
    ),
    "coaches": (
        "coach_id string, first_name string, last_name string, email string, phone string, "
        "hire_date date, specialty string, certification_level string, hourly_rate decimal(6,2), "
        "is_active boolean, loaded_at timestamp_ntz"
    ),
    "tournaments": (
        "tournament_id string, name string, start_date date, end_date date, category string, "
        "entry_fee decimal(6,2), max_participants decimal(38,0), season_year decimal(38,0), "
        "loaded_at timestamp_ntz"
    ),
    "products": (
        "product_id string, name string, category string, brand string, unit_price decimal(8,2), "
        "is_rentable boolean, rental_fee decimal(6,2), stock_quantity decimal(38,0), "
        "loaded_at timestamp_ntz"
    ),
    "lessons": (
        "lesson_id string, member_id string, coach_id string, court_id string, lesson_date date, "
        "start_time string, duration_minutes decimal(38,0), lesson_type string, level string, "
        "price decimal(7,2), status string, created_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "tournament_entries": (
        "entry_id string, tournament_id string, member_id string, registration_date date, "
        "seed decimal(38,0), entry_fee_paid decimal(6,2), final_placement string, "
        "loaded_at timestamp_ntz"
    ),
    "matches": (
        "match_id string, tournament_id string, player1_member_id string, "
        "player2_member_id string, court_id string, match_date date, start_time string, "
        "duration_minutes decimal(38,0), winner_member_id string, score string, round_name string, "
        "loaded_at timestamp_ntz"
    ),
    "invoices": (
        "invoice_id string, member_id string, invoice_date date, due_date date, "
        "total_amount decimal(10,2), status string, payment_method string, paid_date date, "
        "loaded_at timestamp_ntz"
    ),
    "invoice_line_items": (
        "line_item_id string, invoice_id string, category string, description string, "
        "quantity decimal(38,0), unit_amount decimal(8,2), line_amount decimal(10,2), "
        "loaded_at timestamp_ntz"
    ),
    "sales_transactions": (
        "transaction_id string, member_id string, product_id string, transaction_date date, "
        "quantity decimal(38,0), unit_price decimal(8,2), discount_pct decimal(4,2), "
        "total_amount decimal(10,2), loaded_at timestamp_ntz"
    ),
    "equipment_rentals": (
        "rental_id string, member_id string, product_id string, rental_date date, return_date date, "
        "rental_fee decimal(6,2), late_fee decimal(6,2), was_returned boolean, "
        "loaded_at timestamp_ntz"
    ),
}

# Declared keys of the sources: unique and never NULL.
SOURCE_KEYS: dict[str, str] = {
    "club_members": "clublidnummer",
    "coaches": "coach_id",
    "tournaments": "tournament_id",
    "products": "product_id",
    "lessons": "lesson_id",
    "matches": "match_id",
    "invoices": "invoice_id",
    "invoice_line_items": "line_item_id",
    "sales_transactions": "transaction_id",
    "equipment_rentals": "rental_id",
}

# Columns the sources declare NOT NULL besides their keys.
SOURCE_NOT_NULL: dict[str, tuple[str, ...]] = {
    "court_usage": ("startdatum", "banen"),
    "weather_data": ("datetime",),
}

# Personal-data columns of the booking export.
BOOKING_PII = ("e_mail", "telefoonnummer", "persoon", "naam", "telefoonnummer_1", "e_mail_1")

# Personal-data columns of the member export, in its original header spelling.
MEMBER_PII = (
    "Voorletters",
    "Voornaam",
    "Tussenvoegsel",
    "Achternaam",
    "Primair e-mailadres",
    "Overige e-mailadressen",
    "Straatnaam",
    "Huisnr.",
    "Toevoeging",
    "Bondsnummer",
)


def raw_schema(name: str) -> StructType:
    """The declared ``StructType`` of one raw source."""
    try:
        ddl = RAW_SCHEMAS[name]
    except KeyError:
        raise KeyError(f"unknown source {name!r}; known: {sorted(RAW_SCHEMAS)}") from None
    return StructType.fromDDL(ddl)
