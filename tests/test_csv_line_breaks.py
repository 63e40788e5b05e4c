"""Raw exports with line breaks inside quoted fields."""

from fleetpulse.sources import scan_customers


def test_customers_with_a_line_break_in_the_phone_model(spark, tmp_path):
    # Made up: one model name typed over two lines.
    lines = [
        "customer_id,phone_model,app_version",
        'a1,"Phone\nPlus ""X""",4.1',
        "b2,NA,4.2",
    ]
    header = "customer_signed_up_at_local_time,num_days_between_signup_and_first_ride,has_completed_in_app_safety_quiz"
    rows = [lines[0] + "," + header, *(line + ",2023-01-02 03:04:05,1,TRUE" for line in lines[1:])]
    path = tmp_path / "customers.csv"
    path.write_text("\n".join(rows) + "\n")
    found = {r.customer_id: (r.phone_model, r.app_version) for r in scan_customers(spark, str(path)).collect()}
    assert found == {"a1": ('Phone\nPlus "X"', "4.1"), "b2": (None, "4.2")}
