"""Customer account transformations: registration, profiles, addresses and account linking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from tillhouse.functions.columns import first_matching_label, named
from tillhouse.functions.text import has_text, is_email
from tillhouse.functions.times import utc_period_start
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import first_per_key, join_by_key
from tillhouse.operators.orders import deduplicate_orders
from tillhouse.operators.ranking import assign_pages
from tillhouse.operators.validation import (
    ADDRESS_RULES,
    PROFILE_RULES,
    REGISTRATION_RULES,
    passes_all_rules,
)
from tillhouse.sources.scratch import materialize

_REQUEST_ORDER = "requested_at, request_id"


def registered_customers(requests: DataFrame) -> DataFrame:
    """Return the first valid registration for each email, with emails normalised to lower case."""
    valid_registrations = requests.where(
        f"action = 'Register' AND {passes_all_rules(REGISTRATION_RULES)}"
    ).selectExpr(
        "request_id",
        "customer_id",
        "lower(email) AS email",
        "first_name",
        "last_name",
        "concat(first_name, ' ', last_name) AS full_name",
        "phone_number",
        "requested_at",
    )
    return first_per_key(valid_registrations, ["email"], _REQUEST_ORDER)


def registration_outcomes(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Label each registration with its outcome. A valid request with no match in ``customers`` is a duplicate."""
    registrations = (
        requests.where("action = 'Register'")
        .select(
            "request_id",
            "customer_id",
            *named(email="lower(email)", is_valid=passes_all_rules(REGISTRATION_RULES)),
        )
        .distinct()
    )
    registered = customers.select("request_id", "email", "full_name")
    return registrations.join(registered, ["request_id", "email"], "left").select(
        "request_id",
        "customer_id",
        "email",
        *named(
            outcome=first_matching_label(
                {"invalid": "NOT is_valid", "duplicate": "full_name IS NULL"},
                "registered",
            )
        ),
        "full_name",
    )


def customer_profiles(requests: DataFrame) -> DataFrame:
    """Return the current details, address count and default address of each registered, non-deleted customer.

    The default address is the one most recently marked as default, either when added or by a later ``SetDefault``,
    falling back to the first address added. Requests are aggregated per address and then per customer, which avoids
    replaying an account's history in a single task.
    """
    return _build_profiles(requests).select(
        "customer_id", "email", "details.*", "address_count", "default_address_id"
    )


def list_customers(
    requests: DataFrame, page_size: int = 10, page: int | None = None
) -> DataFrame:
    """Paginate current customers and their address IDs in registration order. Return all pages if ``page`` is None."""
    customers = _build_profiles(requests).selectExpr(
        "customer_id",
        "email",
        "details.*",
        "address_ids",
        "start.requested_at AS created_at",
        "updated_at",
        "start.request_id",
    )
    return assign_pages(customers, ["created_at", "request_id"], page_size, page).drop(
        "request_id"
    )


def find_orphan_orders(placed_orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return orders with no matching customer profile, suggesting a customer ID where the order's email matches one."""
    profile_keys = materialize(profiles.select("customer_id", "email"))
    orders = deduplicate_orders(
        placed_orders, "customer_id", "created_at", "total_amount", "customer_email"
    )
    orphans = join_by_key(orders, profile_keys, ["customer_id"], "left_anti")
    email_lookup = profile_keys.selectExpr(
        "email", "customer_id AS suggested_customer_id"
    )
    return (
        orphans.withColumn("email", lower("customer_email"))
        .join(email_lookup, "email", "left")
        .select(
            "order_id",
            "customer_id",
            "created_at",
            "total_amount",
            "suggested_customer_id",
        )
    )


def customer_activity(requests: DataFrame, grain: str = "month") -> DataFrame:
    """Count new profiles, update requests, address requests and customers with any request per period."""
    period_column = f"{grain}_start"
    period_start = named(**{period_column: utc_period_start("requested_at", grain)})
    actions = requests.select(
        *period_start, "request_id", "customer_id", "action"
    ).distinct()
    new_profiles = registered_customers(requests).select(
        *period_start, *named(is_profile="true")
    )
    return (
        union_by_name([actions, new_profiles])
        .groupBy(period_column)
        .agg(
            *named(
                profiles_created="count_if(is_profile)",
                update_requests="count_if(action = 'Update')",
                address_requests="count_if(action = 'AddAddress')",
                active_customers="count(DISTINCT customer_id)",
            )
        )
    )


def find_linked_accounts(requests: DataFrame) -> DataFrame:
    """Group accounts that share an email, phone number or address, directly or transitively.

    Accounts sharing an identifier are linked to the lowest customer ID among them rather than pairwise, so there is
    at most one edge per account and identifier. Phone numbers ending in seven zeros are ignored as placeholders.
    """
    phone_digits = "regexp_replace(phone_number, '[^0-9]', '')"
    has_address = f"{has_text('address.street')} AND {has_text('address.postal_code')}"
    identifiers = (
        requests.selectExpr(
            "customer_id",
            f"""explode(array(
        if({is_email('email')}, concat('email:', lower(email)), NULL),
        if(length({phone_digits}) >= 7 AND NOT endswith({phone_digits}, '0000000'), concat('phone:', {phone_digits}), NULL),
        if({has_address}, concat('home:', length(address.street), ':', address.street, address.postal_code), NULL)
    )) AS detail""",
        )
        .where("detail IS NOT NULL")
        .distinct()
    )
    shared_identifiers = (
        identifiers.groupBy("detail")
        .agg(*named(anchor="min(customer_id)", holders="count(*)"))
        .where("holders > 1")
    )
    edges = join_by_key(
        identifiers, shared_identifiers, ["detail"], "inner"
    ).selectExpr("customer_id AS a", "anchor AS b")
    account_components = connected_components(edges).withColumnRenamed(
        "node", "customer_id"
    )
    groups = account_components.groupBy("component").agg(
        *named(group_id="min(customer_id)", group_size="count(*)")
    )
    account_groups = join_by_key(account_components, groups, ["component"])
    return (
        requests.select("customer_id")
        .distinct()
        .join(account_groups, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _build_profiles(requests: DataFrame) -> DataFrame:
    sort_key = f"struct({_REQUEST_ORDER})"
    first_registrations = (
        registered_customers(requests)
        .groupBy("customer_id")
        .agg(*named(start=f"min({sort_key})"))
    )
    validated_action = f"""CASE
        WHEN action = 'Update' AND {passes_all_rules(PROFILE_RULES)} THEN action
        WHEN action = 'AddAddress' AND address.address_id IS NOT NULL AND {passes_all_rules(ADDRESS_RULES)} THEN action
        WHEN action IN ('Register', 'SetDefault', 'Delete') THEN action END"""
    changes = requests.select(
        "customer_id",
        "email",
        "address.address_id",
        "address.is_default",
        *named(
            place=sort_key,
            effect=validated_action,
            details="struct(first_name, last_name, phone_number)",
        ),
    ).distinct()
    accepted_changes = join_by_key(
        changes, first_registrations, ["customer_id"], "inner"
    ).where("if(effect = 'Register', place = start, place > start)")
    per_address = accepted_changes.groupBy("customer_id", "address_id").agg(
        *named(
            email="max(email) FILTER (WHERE effect = 'Register')",
            latest="max(struct(place, details)) FILTER (WHERE effect IN ('Register', 'Update'))",
            deletes="count_if(effect = 'Delete')",
            additions="count_if(effect = 'AddAddress')",
            first_added="min(place) FILTER (WHERE effect = 'AddAddress')",
            last_flagged="max(place) FILTER (WHERE effect = 'AddAddress' AND is_default)",
            last_chosen="max(place) FILTER (WHERE effect = 'SetDefault')",
            added="collect_list(struct(place, address_id)) FILTER (WHERE effect = 'AddAddress')",
            last_change="max(place) FILTER (WHERE effect IN ('Register', 'Update', 'AddAddress'))",
            start="min(start)",
        )
    )
    last_set_default = (
        "greatest(last_flagged, if(last_chosen > first_added, last_chosen, NULL))"
    )
    profiles = per_address.groupBy("customer_id").agg(
        *named(
            email="lower(max(email))",
            details="max(latest).details",
            deletes="sum(deletes)",
            address_count="sum(additions)",
            default_address_id=f"coalesce(max_by(address_id, {last_set_default}), min_by(address_id, first_added))",
            address_ids="array_join(sort_array(flatten(collect_list(added))).address_id, ',')",
            updated_at=f"max(greatest(last_change, {last_set_default})).requested_at",
            start="min(start)",
        )
    )
    return profiles.where("deletes = 0")
