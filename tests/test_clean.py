"""Cleaners on small hand-written raw rows (all rows are made up for the tests)."""

from marketlake.plans import clean
from marketlake.sources.raw import apply_null_tokens

LINE = ("order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string")


def test_purchases_null_customer_does_not_hide_later_row(spark):
    raw = spark.createDataFrame([
        (1, "o1", None, "delivered", "2021-01-01 10:00:00", None, None, None, None),
        (2, "o1", "c1", " Shipped ", "2021-01-02 10:00:00", None, None, None, None),
        (3, "o1", "c9", "canceled", "2021-01-03 10:00:00", None, None, None, None),
    ], "load_seq bigint, order_id string, customer_id string, order_status string, "
       "order_purchase_timestamp string, order_approved_at string, "
       "order_delivered_carrier_date string, order_delivered_customer_date string, "
       "order_estimated_delivery_date string")
    rows = clean.clean_purchases(raw).collect()
    assert [(r.order_id, r.customer_id, r.order_status) for r in rows] == [("o1", "c1", "shipped")]


def test_lines_dedup_on_raw_text_and_price_rules(spark):
    raw = apply_null_tokens(spark.createDataFrame([
        ("o1", "1", "p1", "s1", "2021-01-01 00:00:00", "58.9", "1"),
        ("o1", "1", "p1", "s1", "2021-01-01 00:00:00", "58.90", "1"),
        ("o1", "1", "p1", "s1", "2021-01-01 00:00:00", "58.90", "1"),
        ("o2", "1", "p1", "s1", None, "0", "1"),
        ("o3", "1", "p1", "s1", None, "-0.001", "1"),
        ("o4", "1", "p1", "s1", None, "x", "1"),
        ("o5", "1", "p1", "s1", None, "10", "-1"),
        ("o6", "1", None, "s1", None, "10", "1"),
    ], LINE))
    rows = sorted(clean.clean_purchase_lines(raw).collect(), key=lambda r: (r.order_id, r.price))
    assert [(r.order_id, r.price, r.freight_value) for r in rows] == [
        ("o1", 58.9, 1.0), ("o1", 58.9, 1.0), ("o2", 0.0, 1.0), ("o5", 10.0, None)]


def test_review_scores(spark):
    raw = spark.createDataFrame(
        [(i, f"r{i}", "o1", s, None, "  bom \r\n", None, None)
         for i, s in enumerate(["0", "1", "5.9", "6", "4.6", "cinco", "-1"])],
        "load_seq bigint, review_id string, order_id string, review_score string, "
        "review_comment_title string, review_comment_message string, "
        "review_creation_date string, review_answer_timestamp string")
    rows = sorted(clean.clean_reviews(raw).collect(), key=lambda r: r.review_id)
    assert [r.review_score for r in rows] == [None, 1, 5, None, 4, None, None]
    assert {r.review_comment_message for r in rows} == {"bom"}


def test_products_default_and_translate(spark):
    names = spark.createDataFrame([
        (0, "a", "x"), (1, "a", "y"), (2, "a", "x"), (3, "b", None), (4, "sem_categoria", None),
    ], "load_seq bigint, product_category_name string, product_category_name_english string")
    cleaned_names = clean.clean_category_names(names)
    assert cleaned_names.count() == 4
    raw = spark.createDataFrame([
        (0, "p1", " a ", "12.7", "-3", None, None, None, None, None),
        (1, "p2", "  ", "1", "1", None, None, None, None, None),
        (2, "p3", "b", "1", "1", None, None, None, None, None),
        (3, "p4", "zz", "1", "1", None, None, None, None, None),
        (4, "p1", "b", "1", "1", None, None, None, None, None),
    ], "load_seq bigint, product_id string, product_category_name string, "
       "product_name_lenght string, product_description_lenght string, "
       "product_photos_qty string, product_weight_g string, product_length_cm string, "
       "product_height_cm string, product_width_cm string")
    got = {r.product_id: (r.product_category_name, r.product_category_name_en,
                          r.product_name_lenght, r.product_description_lenght)
           for r in clean.clean_products(raw, cleaned_names).collect()}
    assert got == {"p1": ("a", "y", 12, None), "p2": ("sem_categoria", "unknown", 1, 1),
                   "p3": ("b", "unknown", 1, 1), "p4": ("zz", "unknown", 1, 1)}


def test_geolocation_mean_and_mode(spark):
    raw = spark.createDataFrame([
        (0, "01000", "1", "0", "b", "sp"), (1, "01000", "1", "0", None, "SP"),
        (2, "01000", "4", "0", "a", "rj"), (3, "01000 ", "abc", "0", "a", "rj"),
        (4, None, "1", "1", "a", "rj"),
    ], "load_seq bigint, geolocation_zip_code_prefix string, geolocation_lat string, "
       "geolocation_lng string, geolocation_city string, geolocation_state string")
    rows = clean.clean_geolocation(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.geolocation_zip_code_prefix, r.geolocation_lat, r.geolocation_city,
            r.geolocation_state, r.geolocation_location_code) == ("01000", 2.0, "A", "SP", "BR-SP")
