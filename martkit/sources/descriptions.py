"""Descriptions of the bronze, silver and gold tables and columns, stored as schema metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field metadata keys. Spark displays `COMMENT` as the column comment.
COMMENT = "comment"
TABLE_COMMENT = "table_comment"

TABLE_DESCRIPTIONS = {
    "raw_orders": "Order headers as exported, with their times still as text.",
    "raw_order_items": "Exported order lines, one for each unit sold.",
    "raw_customers": "Exported customer accounts; one person may have several.",
    "raw_sellers": "Exported sellers and the places they ship from.",
    "raw_products": "The exported catalog, with listing sizes and parcel measurements.",
    "raw_payments": "Exported payments, one or more for an order.",
    "raw_reviews": "Exported customer reviews, with their scores and free text.",
    "raw_geolocation": "Exported map points, many for each zip prefix.",
    "raw_category_names": "English names for the Portuguese product categories.",
    "stg_orders": "Orders that have an id, with parsed times and their lateness.",
    "stg_order_items": "Order lines that name their order, product and seller, with their cost.",
    "stg_customers": "Accounts that have an id, with upper-cased places and their region.",
    "stg_sellers": "Sellers that have an id, with upper-cased places and their region.",
    "stg_products": "Products that have an id, with parcel volume and a flag for gaps.",
    "stg_payments": "Payments that moved money, labelled by the length of their plan.",
    "stg_reviews": "Scored reviews, with their sentiment and the time taken to answer.",
    "int_orders_enhanced": "Staged orders with their customer, payments and delivery time.",
    "int_order_items_enriched": "Staged order lines with their product's and seller's attributes.",
    "fct_orders": "The order fact: customer, delivery, payment, basket and review measures.",
    "dim_customers": "Customer accounts with their orders, spending, ratings and segment.",
    "dim_products": "Products with their sales, reviews and a class for each.",
    "dim_sellers": "Sellers with their range, sales, punctuality, ratings and tier.",
}

# Shared by all columns of the same name, unless overridden in `COLUMN_DESCRIPTIONS_BY_TABLE`.
COLUMN_DESCRIPTIONS = {
    "order_id": "Identifies the order; repeats are tested for, not prevented.",
    "customer_id": "Identifies the customer's account.",
    "customer_unique_id": "Identifies the person behind one or more accounts.",
    "product_id": "Identifies the product in the catalog.",
    "seller_id": "Identifies the seller.",
    "review_id": "Identifies the review, which may be filed under two orders.",
    "order_item_id": "The unit's number within its order, from 1.",
    "order_status": "The stage that the order has reached, such as shipped or delivered.",
    "order_purchase_timestamp": "When the order was placed, at UTC-3.",
    "order_approved_at": "When its payment was approved, at UTC-3.",
    "order_delivered_carrier_date": "When the carrier picked the parcel up, at UTC-3.",
    "order_delivered_customer_date": "When the parcel reached the customer, at UTC-3.",
    "order_estimated_delivery_date": "The delivery day promised at purchase, at midnight.",
    "shipping_limit_date": "The seller's deadline for handing the unit to the carrier.",
    "days_late": "Calendar days from the promised day to delivery; negative when early.",
    "delivered_on_time": "Whether the order is delivered and came no later than promised.",
    "days_to_delivery": "Calendar days from purchase to delivery.",
    "price": "What the unit sold for, in BRL.",
    "freight_value": "The shipping charged for the unit, in BRL.",
    "total_item_cost": "Price plus freight in BRL, missing freight counting as 0.",
    "has_invalid_values": "Whether the price or the freight is negative.",
    "customer_zip_code_prefix": "The first five digits of the customer's postal code.",
    "customer_city": "The city that the account's orders go to.",
    "customer_state": "The two-letter state that the account's orders go to.",
    "customer_region": "The part of Brazil that the customer is in; null without an account.",
    "region": "The part of Brazil that the state lies in, or Unknown.",
    "seller_zip_code_prefix": "The first five digits of the seller's postal code.",
    "seller_city": "The city that the seller ships from.",
    "seller_state": "The two-letter state that the seller ships from.",
    "seller_region": "The part of Brazil that the seller ships from.",
    "product_category_name": "The catalog category, in Portuguese.",
    "product_category_name_english": "The same category in English.",
    "product_name_lenght": "Characters in the listing's title.",
    "product_description_lenght": "Characters in the listing's text.",
    "product_photos_qty": "Photos in the listing.",
    "photo_count": "How many photos the listing has.",
    "product_weight_g": "The parcel's weight in grams.",
    "product_length_cm": "The parcel's length in centimetres.",
    "product_height_cm": "The parcel's height in centimetres.",
    "product_width_cm": "The parcel's width in centimetres.",
    "product_volume_liters": "The parcel's volume in litres; null if a side is unknown.",
    "incomplete_info": "Whether the category, weight or length is missing.",
    "payment_sequential": "The payment's number within its order, from 1.",
    "payment_type": "How it was paid, such as credit_card or boleto.",
    "payment_installments": "The monthly parts that the payment is split into.",
    "payment_value": "The amount paid, in BRL.",
    "payment_term_category": "Immediate, or Short-, Medium- or Long-term, by installments.",
    "total_payment": "The sum of the order's staged payments, in BRL.",
    "payment_amount": "All that was paid for the order, in BRL.",
    "payment_method_count": "The distinct payment types used for the order.",
    "max_installments": "The order's longest plan; null if all was paid at once.",
    "review_score": "The customer's rating, meant to be from 1 to 5.",
    "review_comment_title": "The heading that the customer gave the review.",
    "review_comment_message": "What the customer wrote, in Portuguese.",
    "review_creation_date": "The day that the review was opened.",
    "review_answer_timestamp": "When the review was answered, at UTC-3.",
    "sentiment": "The score in words, from Very Negative to Very Positive.",
    "seller_responded": "Whether the review has a valid answer time.",
    "days_to_respond": "Whole 24-hour periods from the review's creation to its answer.",
    "geolocation_zip_code_prefix": "The five-digit postal prefix that the point belongs to.",
    "geolocation_lat": "The point's latitude in degrees.",
    "geolocation_lng": "The point's longitude in degrees.",
    "geolocation_city": "The city that the point lies in, as it was typed.",
    "geolocation_state": "The two-letter state that the point lies in.",
    "item_count": "The units in the order.",
    "total_items_price": "The prices of the order's units together, in BRL.",
    "total_freight": "The shipping charged for the whole order, in BRL.",
    "total_order_value": "The order's prices plus freight, in BRL.",
    "avg_item_price": "The mean price of a unit, in BRL.",
    "review_count": "The scored reviews of the order.",
    "avg_rating": "The mean score of the order's reviews.",
    "max_rating": "The best score that the order got.",
    "min_rating": "The worst score that the order got.",
    "rating_category": "The mean score in words, from Poor to Excellent.",
    "total_orders": "The distinct orders that had at least one of its units.",
    "on_time_orders": "The account's orders that were delivered on time.",
    "on_time_pct": "On-time orders as a percentage of all the account's orders.",
    "completed_orders": "The account's orders that are delivered.",
    "canceled_orders": "The account's orders that are canceled or unavailable.",
    "total_lifetime_value": "All that the account ordered, with freight, in BRL.",
    "avg_order_value": "The mean cost with freight of a unit, not of an order, in BRL.",
    "last_order_date": "When the account last bought something.",
    "first_order_date": "When the account first bought something.",
    "avg_customer_rating": "The mean score that the account gave, to two decimals.",
    "total_reviews": "The reviews with an id that the account wrote.",
    "positive_reviews": "Reviews scored 4 or more, each counted once per unit in its order.",
    "negative_reviews": "Reviews scored 2 or less, each counted once per unit in its order.",
    "customer_segment": "High Value from 1,000 BRL, Medium Value from 500, else Low Value.",
    "total_items_sold": "The units sold, in orders of any status.",
    "total_revenue": "The prices of all units sold, without freight, in BRL.",
    "avg_price": "The mean price that the product sold for, to the cent.",
    "min_price": "The lowest price that the product sold for.",
    "max_price": "The highest price that the product sold for.",
    "total_cost_value": "The product's sales with freight, in BRL.",
    "sales_category": "From Low Sales to Best Seller, at 10, 50 and 100 units.",
    "product_count": "The distinct products that the seller has sold.",
    "category_count": "The distinct categories that the seller has sold in.",
    "avg_photos_per_product": "Mean photos in the seller's listings, weighted by units sold.",
    "total_gross_cost": "The seller's sales with freight, in BRL.",
    "total_items_reviewed": "Units with an order header, once per review or once without any.",
    "on_time_items": "Those of the units counted for reviews that arrived on time.",
    "avg_days_late": "The mean lateness of the seller's units in days; negative when early.",
    "avg_seller_rating": "The mean score of the seller's orders, weighted by units.",
    "seller_tier": "From Emerging to Top Tier, at 5,000, 20,000 and 50,000 BRL of revenue.",
    "delivery_performance": "From Needs Improvement to Excellent, at 70, 85 and 95% on time.",
}
COLUMN_DESCRIPTIONS_BY_TABLE = {
    "dim_customers": {
        "total_orders": "The orders that the account placed, in any status.",
        "positive_reviews": "The account's reviews that are scored 4 or more.",
    },
    "dim_products": {
        "total_reviews": "Reviews with an id, each counted once per unit in its order.",
        "avg_rating": "The mean score of the product's orders, weighted by units.",
    },
    "dim_sellers": {
        "on_time_pct": "On-time units as a percentage of those counted for reviews."
    },
}


def with_descriptions(table_name: str, df: DataFrame) -> DataFrame:
    """Add descriptions as schema metadata, which Parquet preserves. Skip unlisted tables."""
    if table_name not in TABLE_DESCRIPTIONS:
        return df
    descriptions = COLUMN_DESCRIPTIONS | COLUMN_DESCRIPTIONS_BY_TABLE.get(
        table_name, {}
    )
    metadata_by_column = {
        name: {COMMENT: descriptions[name]} if name in descriptions else {}
        for name in df.columns
    }
    metadata_by_column[df.columns[0]][TABLE_COMMENT] = TABLE_DESCRIPTIONS[table_name]
    return df.select(
        [
            F.col(name).alias(name, metadata=metadata)
            for name, metadata in metadata_by_column.items()
        ]
    )
