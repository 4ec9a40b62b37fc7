"""Small listings in the raw 12-column layout, made up for the tests."""

RAW_SCHEMA = (
    "car_name string, year int, selling_price int, km_driven int, fuel string, "
    "seller_type string, transmission string, owner string, mileage string, engine string, "
    "max_power string, seats int"
)


def listing(number: int) -> tuple:
    """A complete listing; each category has its own cycle of values."""
    return (
        f"Car {number}", 2008 + number, 90_000 + 41_500 * number, 150_000 - 9_700 * number,
        ("Petrol", "LPG", "Petrol", "Diesel", "CNG")[number % 5], ("Dealer", "Individual", "Dealer")[number % 3],
        ("Automatic", "Manual")[number % 2], ("Second Owner", "First Owner", "Demo Vehicle", "First Owner")[number % 4],
        f"{14.5 + number} kmpl", f"{900 + 110 * (number * 3 % 7)} CC", f"{55.25 + 6 * (number * 5 % 11)} bhp", 4 + number % 4)


COMPLETE = [listing(number) for number in range(12)]

# One complete row, one NULL in every critical column, one with only a malformed engine.
WITH_NULLS = [
    ("Kappa 1.2", 2017, 583100, 41260, "Petrol", "Dealer", "Manual", "First Owner", "19.6 kmpl", "1234 CC", "79.4 bhp", 5),
    ("Lambda 1.0", None, None, None, "Diesel", "Individual", "Manual", "First Owner", None, None, None, 5),
    ("Mu 1.5", 2021, 871300, 8790, "Diesel", "Dealer", "Automatic", "First Owner", "17.3 kmpl", "1.2.3 CC", "108.6 bhp", 5),
]

NULL_SEATS = [listing(3)[:11] + (None,)]
