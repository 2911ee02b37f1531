"""Published schemas of the core tables, with column descriptions.

Declared ``NUMBER(p,0)`` columns are published as ``int`` up to nine
digits and ``bigint`` beyond; court numbers are ``bigint``. Clock times
are ``HH:mm:ss`` text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from courtwise.operators.contract import published_schema

# Descriptions shared by every table that publishes the column.
COLUMN_DOCS: dict[str, str] = {
    "reservation_id": "Stable booking id: MD5 of court, date and start time.",
    "reservation_date": "Day the court is used.",
    "reservation_start": "Start of the booking as a local timestamp on the booking date.",
    "reservation_end": "End of the booking as a local timestamp on the booking date.",
    "start_time": "Start clock time, HH:mm:ss.",
    "end_time": "End clock time, HH:mm:ss; the end of the day is 00:00:00.",
    "court_number": "Court number.",
    "reservation_type": "Booking or slot type as exported.",
    "event_description": "Free-text description of the booking or slot.",
    "duration_in_mins": "Length in minutes.",
    "slot_key": "Court, date and start time joined with underscores.",
    "is_winter_break": "True on days of a winter break.",
    "daily_court_key": "Court and date joined with an underscore.",
    "booked_slots": "Slots of a booked type.",
    "available_slots": "Free slots.",
    "total_playable_slots": "Booked plus free slots.",
    "booked_minutes": "Minutes of booked slots.",
    "available_minutes": "Minutes of booked plus free slots.",
    "utilization_pct": "Booked slots as a percentage of playable slots, two places.",
    "start_hour": "Hour of day the slot or booking starts in.",
    "temperature": "Air temperature in degrees Celsius.",
    "thermal_sensation": "Felt temperature in degrees Celsius.",
    "humidity": "Relative humidity in percent.",
    "precipitation": "Precipitation in mm.",
    "snow": "Snowfall.",
    "wind_gust": "Wind gust speed.",
    "wind_speed": "Wind speed.",
    "solar_energy": "Solar energy.",
    "ideal_weather": "Temperature 10-35, no rain and wind at most 20; NULL when unknown.",
    "datetime": "Local wall-clock time of the observation.",
    "member_id": "Club member number.",
    "post_code": "Postal code.",
    "city": "Town of residence, title-cased.",
    "country": "Country of residence, title-cased.",
    "labels": "Semicolon-separated member labels.",
    "roll": "Semicolon-separated member roles.",
    "is_club_member": "Member of the club.",
    "is_knltb_member": "Member of the national tennis federation.",
    "gender": "Gender as registered.",
    "current_type_of_membership": "Active membership type.",
    "current_membership_start_date": "Start of the active membership.",
    "inactive_type_of_membership": "Former membership type.",
    "former_membership_start_date": "Start of the former membership.",
    "active_products": "Active products.",
    "active_product_date": "Date of the active products.",
    "inactive_products": "Former products.",
    "inactive_products_date": "Date of the former products.",
    "additional_information": "Extra information.",
    "reasons_for_cancellation": "Reason given for cancelling the membership.",
    "reasons_for_cancellation_comment": "Comment on the cancellation.",
    "club_app_login_date": "Date of the club app login.",
    "services_current_year": "Service points this season.",
    "singles_level": "Singles playing strength, whole grade.",
    "doubles_level": "Doubles playing strength, whole grade.",
    "padel_level": "Padel playing strength, whole grade.",
    "ranking_singles": "Singles rating.",
    "ranking_doubles": "Doubles rating.",
    "ranking_padel": "Padel rating.",
    "choice_of_membership": "Membership chosen.",
    "volunteer_type": "Volunteer work.",
    "birth_date": "Date of birth.",
    "member_since": "Date the member joined.",
    "age": "Age in calendar years as of the run date.",
    "age_group": "Age floored to the decade.",
    "membership_length_in_months": "Calendar months from joining to the run date.",
    "day_of_week": "Day of week, Sunday 0 to Saturday 6.",
    "day_of_week_name": "Three-letter day name.",
    "is_weekend": "Saturday or Sunday.",
    "coach_id": "Coach id.",
    "first_name": "First name.",
    "last_name": "Last name.",
    "full_name": "First and last name.",
    "email": "E-mail address.",
    "phone": "Phone number.",
    "hire_date": "Date the coach was hired.",
    "years_at_club": "Calendar years from hiring to the run date.",
    "specialty": "Coaching specialty.",
    "certification_level": "Coaching certification.",
    "hourly_rate": "Hourly rate.",
    "is_active": "Coach is active.",
    "tournament_id": "Tournament id.",
    "tournament_name": "Tournament name.",
    "start_date": "First day.",
    "end_date": "Last day.",
    "duration_days": "Days from first to last day, both included.",
    "is_multi_day": "Ends after the day it starts.",
    "category": "Category.",
    "entry_fee": "Entry fee.",
    "max_participants": "Maximum number of participants.",
    "season_year": "Season.",
    "product_id": "Product id.",
    "product_name": "Product name.",
    "brand": "Brand.",
    "unit_price": "Unit price.",
    "is_rentable": "Product can be rented.",
    "rental_fee": "Rental fee.",
    "stock_quantity": "Units in stock.",
    "is_service": "Product is a service.",
    "is_in_stock": "At least one unit in stock.",
    "lesson_id": "Lesson id.",
    "lesson_date": "Day of the lesson.",
    "duration_minutes": "Planned length in minutes.",
    "lesson_type": "Lesson type.",
    "skill_level": "Skill level of the lesson.",
    "price": "Price.",
    "status": "Status as recorded.",
    "is_cancelled": "Status is exactly Cancelled.",
    "court_id": "Court label as recorded.",
    "coach_name": "Coach full name.",
    "coach_specialty": "Coach specialty.",
    "created_at": "Time the record was created.",
    "entry_id": "Entry id.",
    "tournament_category": "Tournament category.",
    "registration_date": "Registration date.",
    "seed": "Seed.",
    "entry_fee_paid": "Entry fee paid.",
    "final_placement": "Final placement.",
    "is_champion": "Placement is Champion.",
    "match_id": "Match id.",
    "round_name": "Round.",
    "match_date": "Day of the match.",
    "player1_member_id": "First player's member id.",
    "player2_member_id": "Second player's member id.",
    "winner_member_id": "Winner's member id.",
    "winner_is_player1": "The first player won.",
    "score": "Score by set.",
    "sets_played": "Number of sets in the score.",
    "invoice_id": "Invoice id.",
    "invoice_date": "Invoice date.",
    "due_date": "Due date.",
    "paid_date": "Date paid.",
    "days_to_pay": "Days from invoice to payment.",
    "total_amount": "Total amount.",
    "is_paid": "Status is exactly Paid.",
    "is_overdue": "Status is exactly Overdue.",
    "payment_method": "Payment method.",
    "line_item_id": "Invoice line id.",
    "description": "Line description.",
    "quantity": "Quantity.",
    "unit_amount": "Amount per unit.",
    "line_amount": "Line amount.",
    "transaction_id": "Sale id.",
    "transaction_date": "Day of the sale.",
    "product_category": "Product category.",
    "product_brand": "Product brand.",
    "discount_pct": "Discount percentage.",
    "gross_amount": "Quantity times unit price, to the cent.",
    "net_amount": "Amount recorded for the sale.",
    "rental_id": "Rental id.",
    "rental_date": "Day the equipment went out.",
    "return_date": "Day the equipment came back.",
    "rental_duration_days": "Days from rental to return.",
    "late_fee": "Late fee.",
    "total_fee": "Rental fee plus late fee.",
    "was_returned": "Equipment was returned.",
    "date_key": "Calendar day.",
    "snapshot_id": "Id of the history version.",
    "valid_from": "Start of the version's validity.",
    "valid_to": "End of the version's validity; NULL while current.",
    "updated_at": "Time the version was written.",
}

PUBLISHED: dict[str, tuple[tuple[str, str], ...]] = {
    "dim_calendar": (("date_key", "date"),),
    "dim_members": (
        ("member_id", "bigint"), ("post_code", "string"), ("city", "string"), ("country", "string"),
        ("labels", "string"), ("roll", "string"), ("is_club_member", "boolean"),
        ("is_knltb_member", "boolean"), ("gender", "string"), ("current_type_of_membership", "string"),
        ("current_membership_start_date", "date"), ("inactive_type_of_membership", "string"),
        ("former_membership_start_date", "date"), ("active_products", "string"),
        ("active_product_date", "date"), ("inactive_products", "string"),
        ("inactive_products_date", "date"), ("additional_information", "string"),
        ("reasons_for_cancellation", "string"), ("reasons_for_cancellation_comment", "string"),
        ("club_app_login_date", "date"), ("services_current_year", "int"), ("singles_level", "int"),
        ("doubles_level", "int"), ("padel_level", "int"), ("ranking_singles", "double"),
        ("ranking_doubles", "double"), ("ranking_padel", "double"), ("choice_of_membership", "string"),
        ("volunteer_type", "string"), ("birth_date", "date"), ("member_since", "date"), ("age", "int"),
        ("age_group", "int"), ("membership_length_in_months", "int"),
    ),
    "fct_court_usage": (
        ("slot_key", "string"), ("reservation_id", "string"), ("court_number", "bigint"),
        ("reservation_date", "date"), ("start_time", "string"), ("end_time", "string"),
        ("reservation_type", "string"), ("event_description", "string"), ("duration_in_mins", "int"),
        ("is_winter_break", "boolean"),
    ),
    "fct_weather": (
        ("datetime", "timestamp_ntz"), ("temperature", "double"), ("thermal_sensation", "double"),
        ("humidity", "double"), ("precipitation", "double"), ("snow", "double"), ("wind_gust", "double"),
        ("wind_speed", "double"), ("solar_energy", "double"), ("ideal_weather", "boolean"),
    ),
    "bridge_member_reservations": (("reservation_id", "string"), ("member_id", "bigint")),
    "fct_reservations": (
        ("reservation_id", "string"), ("reservation_date", "date"),
        ("reservation_start", "timestamp_ntz"), ("reservation_end", "timestamp_ntz"),
        ("start_time", "string"), ("end_time", "string"), ("court_number", "bigint"),
        ("reservation_type", "string"), ("event_description", "string"), ("duration_in_mins", "bigint"),
    ),
    "fct_reservation_events": (
        ("reservation_id", "string"), ("reservation_date", "date"), ("court_number", "bigint"),
        ("start_time", "string"), ("end_time", "string"), ("duration_in_mins", "bigint"),
        ("day_of_week", "int"), ("day_of_week_name", "string"), ("start_hour", "int"),
        ("member_id", "bigint"), ("gender", "string"), ("age_group", "int"), ("city", "string"),
        ("current_type_of_membership", "string"), ("is_club_member", "boolean"),
        ("is_knltb_member", "boolean"),
    ),
    "fct_daily_court_stats": (
        ("daily_court_key", "string"), ("court_number", "bigint"), ("reservation_date", "date"),
        ("booked_slots", "bigint"), ("available_slots", "bigint"), ("total_playable_slots", "bigint"),
        ("booked_minutes", "bigint"), ("available_minutes", "bigint"), ("utilization_pct", "decimal(23,2)"),
    ),
    "fct_hourly_weather_usage": (
        ("reservation_date", "date"), ("start_hour", "int"), ("court_number", "bigint"),
        ("booked_slots", "bigint"), ("available_slots", "bigint"), ("utilization_pct", "decimal(23,2)"),
        ("temperature", "double"), ("precipitation", "double"), ("wind_speed", "double"),
        ("ideal_weather", "boolean"),
    ),
    "dim_coaches": (
        ("coach_id", "string"), ("first_name", "string"), ("last_name", "string"), ("full_name", "string"),
        ("email", "string"), ("phone", "string"), ("hire_date", "date"), ("years_at_club", "int"),
        ("specialty", "string"), ("certification_level", "string"), ("hourly_rate", "decimal(6,2)"),
        ("is_active", "boolean"),
    ),
    "dim_tournaments": (
        ("tournament_id", "string"), ("tournament_name", "string"), ("start_date", "date"),
        ("end_date", "date"), ("duration_days", "int"), ("is_multi_day", "boolean"), ("category", "string"),
        ("entry_fee", "decimal(6,2)"), ("max_participants", "int"), ("season_year", "int"),
    ),
    "dim_products": (
        ("product_id", "string"), ("product_name", "string"), ("category", "string"), ("brand", "string"),
        ("unit_price", "decimal(8,2)"), ("is_rentable", "boolean"), ("rental_fee", "decimal(6,2)"),
        ("stock_quantity", "int"), ("is_service", "boolean"), ("is_in_stock", "boolean"),
    ),
    "fct_lessons": (
        ("lesson_id", "string"), ("lesson_date", "date"), ("start_time", "string"), ("start_hour", "int"),
        ("day_of_week", "int"), ("day_of_week_name", "string"), ("is_weekend", "boolean"),
        ("duration_minutes", "int"), ("lesson_type", "string"), ("skill_level", "string"),
        ("price", "decimal(7,2)"), ("status", "string"), ("is_cancelled", "boolean"), ("court_id", "string"),
        ("court_number", "bigint"), ("coach_id", "string"), ("coach_name", "string"),
        ("coach_specialty", "string"), ("member_id", "string"), ("gender", "string"), ("age_group", "int"),
        ("city", "string"), ("current_type_of_membership", "string"), ("created_at", "timestamp_ntz"),
    ),
    "fct_tournament_entries": (
        ("entry_id", "string"), ("tournament_id", "string"), ("tournament_name", "string"),
        ("tournament_category", "string"), ("season_year", "int"), ("registration_date", "date"),
        ("seed", "int"), ("entry_fee_paid", "decimal(6,2)"), ("final_placement", "string"),
        ("is_champion", "boolean"), ("member_id", "string"), ("gender", "string"), ("age_group", "int"),
        ("city", "string"),
    ),
    "fct_matches": (
        ("match_id", "string"), ("tournament_id", "string"), ("tournament_name", "string"),
        ("tournament_category", "string"), ("season_year", "int"), ("round_name", "string"),
        ("match_date", "date"), ("start_time", "string"), ("duration_minutes", "int"), ("court_id", "string"),
        ("court_number", "bigint"), ("player1_member_id", "string"), ("player2_member_id", "string"),
        ("winner_member_id", "string"), ("winner_is_player1", "boolean"), ("score", "string"),
        ("sets_played", "int"),
    ),
    "fct_invoices": (
        ("invoice_id", "string"), ("member_id", "string"), ("gender", "string"), ("age_group", "int"),
        ("city", "string"), ("current_type_of_membership", "string"), ("invoice_date", "date"),
        ("due_date", "date"), ("paid_date", "date"), ("days_to_pay", "int"), ("total_amount", "decimal(10,2)"),
        ("status", "string"), ("is_paid", "boolean"), ("is_overdue", "boolean"), ("payment_method", "string"),
    ),
    "fct_invoice_line_items": (
        ("line_item_id", "string"), ("invoice_id", "string"), ("invoice_date", "date"),
        ("member_id", "string"), ("category", "string"), ("description", "string"), ("quantity", "int"),
        ("unit_amount", "decimal(8,2)"), ("line_amount", "decimal(10,2)"),
    ),
    "fct_sales_transactions": (
        ("transaction_id", "string"), ("transaction_date", "date"), ("member_id", "string"),
        ("gender", "string"), ("age_group", "int"), ("city", "string"), ("product_id", "string"),
        ("product_name", "string"), ("product_category", "string"), ("product_brand", "string"),
        ("quantity", "int"), ("unit_price", "decimal(8,2)"), ("discount_pct", "decimal(4,2)"),
        ("gross_amount", "decimal(14,2)"), ("net_amount", "decimal(10,2)"),
    ),
    "fct_equipment_rentals": (
        ("rental_id", "string"), ("member_id", "string"), ("gender", "string"), ("age_group", "int"),
        ("city", "string"), ("product_id", "string"), ("product_name", "string"),
        ("product_category", "string"), ("rental_date", "date"), ("return_date", "date"),
        ("rental_duration_days", "int"), ("rental_fee", "decimal(6,2)"), ("late_fee", "decimal(6,2)"),
        ("total_fee", "decimal(7,2)"), ("was_returned", "boolean"),
    ),
}


def schema_of(table: str) -> StructType:
    """The published schema of a core table, with descriptions as column comments."""
    return published_schema(PUBLISHED[table], COLUMN_DOCS)
