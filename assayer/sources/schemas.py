"""Input table schemas. All timestamps are UTC instants with microsecond precision."""

TABLE_SCHEMAS = {
    # Purchases as loaded, one row per delivery.
    "purchase_summary": """
        user_id bigint, product_id bigint, expire_time_after_purchase timestamp, transaction_id bigint,
        created_at timestamp, received_at timestamp, load_id bigint""",
    # Upstream payment charges.
    "payment_transaction": """
        transaction_id bigint, user_id bigint, product_id bigint, created_at timestamp, amount_cents bigint,
        currency_code string, pay_status string, gateway_note string""",
    # One row per load into purchase_summary.
    "load_log": """
        load_id bigint, after_load_id bigint, finished_at timestamp, declared_rows bigint, load_note string,
        marked_faulty boolean""",
    # One user's purchases of one product, in the order the store sent them.
    "purchase_history": """
        history_id bigint, fetched_at timestamp,
        purchases array<struct<user_id: bigint, product: bigint, expire_time_after_purchase: timestamp,
                               transaction_id: bigint, created_at: timestamp>>""",
    # Raw lines from reseller JSON files.
    "purchase_feed": "line_id bigint, file_name string, raw_text string",
    # The test case names in each suite, in execution order.
    "test_suites": "suite_id bigint, suite_name string, tests array<string>",
    # Test inputs; a test case consists of the rows that share suite_id and case_name, ordered by row_id.
    "test_case_rows": """
        row_id bigint, suite_id bigint, case_name string, user_id bigint, product_id bigint,
        expire_time_after_purchase timestamp, transaction_id bigint, created_at timestamp, expected timestamp""",
    # Test results from past runs; is_failed is null for an aborted test.
    "test_run_history": """
        run_id bigint, suite_id bigint, run_at timestamp, code_revision string, test_id string, is_failed boolean""",
    # JSON reports saved from past runs.
    "report_archive": "report_id bigint, suite_id bigint, saved_at timestamp, report_text string",
    # Scheduler heartbeats, emitted whether or not any purchases arrive.
    "scheduler_heartbeat": "beat_id bigint, beat_at timestamp",
    # The subscription plan catalog.
    "subscription_products": "product_id bigint, product_name string, period_days bigint, price_cents bigint",
    # Data quality checks stored as configuration.
    "check_rules": """
        rule_id bigint, test_id string, check_kind string, target_table string, column_a string, column_b string,
        min_rows bigint""",
}

PRODUCTION_TABLES = ("purchase_summary", "payment_transaction")

# Key columns of a subscription, a purchase and a test case.
SUBSCRIPTION_KEY = ("user_id", "product_id")
PURCHASE_COLUMNS = ("user_id", "product_id", "transaction_id", "created_at")
CASE = ("suite_id", "case_name")

# The order in which a subscription's purchases take effect.
PURCHASE_ORDER = ("created_at", "transaction_id")

EXPIRY_COL = "expire_time_after_purchase"
