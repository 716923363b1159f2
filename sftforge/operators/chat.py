"""Chat requests: validation, prompts, generation settings and completion objects.

The serving endpoint's per-request logic becomes column expressions over a
table of raw request bodies, so a day of requests is one scan plus one
shuffle on ``request_id`` (to answer a redelivered request once).  Bodies
are parsed once into a VARIANT, which keeps each field's JSON type, so the
request schema (string ``model``, non-empty ``messages`` of objects with
string ``role`` and ``content``, typed optional settings) is checked with
built-in expressions instead of per-row Python.

Model output arrives as a table of streamed text pieces.  One request may
hold a large share of all pieces, so pieces are first combined within
``(request_id, seq bucket)`` groups of bounded size and only the bucket
results meet per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftforge.session import cut_lineage

# Serving defaults for generation settings that are absent, null or zero.
DEFAULT_MAX_TOKENS = 512
DEFAULT_TEMPERATURE = 0.7
DEFAULT_TOP_P = 0.9

# The serving model's id written into completion objects.
DEFAULT_MODEL_NAME = "chat-model"

# Labels of the recognised roles, in the order system, user, assistant.
ROLE_LABELS = {"system": "[System]: ", "user": "[User]: ", "assistant": "[Assistant]: "}

PROMPT_HEAD = "### Instruction:\n"
PROMPT_TAIL = "\n\n### Response:\n"

# Pieces per (request, bucket) group when reassembling replies.
PIECE_BUCKET = 4096

MESSAGE_TYPE = "array<struct<role:string,content:string>>"

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def _field_type(v: Column, field: str) -> Column:
    """JSON type of ``field`` in the object ``v``: null when absent, ``VOID`` when null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _optional(t: Column, allowed: tuple[str, ...], decimal: bool = False) -> Column:
    ok = t.isNull() | (t == F.lit("VOID")) | t.isin(*allowed)
    if decimal:
        ok = ok | t.startswith("DECIMAL")
    return ok


def parse_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Validate each raw request body and extract its fields.

    Adds ``valid``, ``model``, ``messages``, ``stream``, ``max_tokens``,
    ``temperature``, ``top_p`` and ``error``.  Invalid rows keep their other
    columns, get null fields and a non-null ``error`` naming the first
    problem.  A missing ``stream`` means true and an explicit null false.

    Spark's parser ignores text after the first JSON value. The body is
    therefore parsed inside an array and inside an object: text after it cannot
    continue both. Of a repeated key the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_list = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    parsed = df.withColumn("_v", F.when(in_list.isNotNull(), F.try_variant_get(in_object, "$.body", "variant")))
    v = F.col("_v")
    msgs = F.try_variant_get(v, "$.messages", "array<variant>")
    bad_role = F.exists(
        msgs,
        lambda m: F.coalesce(F.schema_of_variant(F.try_variant_get(m, "$.role", "variant")), F.lit("")) != "STRING",
    )
    bad_content = F.exists(
        msgs,
        lambda m: F.coalesce(F.schema_of_variant(F.try_variant_get(m, "$.content", "variant")), F.lit(""))
        != "STRING",
    )
    bad_object = F.exists(msgs, lambda m: ~F.schema_of_variant(m).startswith("OBJECT"))
    typed = parsed.select(
        "*",
        F.schema_of_variant(v).alias("_t"),
        _field_type(v, "model").alias("_t_model"),
        _field_type(v, "messages").alias("_t_messages"),
        _field_type(v, "stream").alias("_t_stream"),
        _field_type(v, "max_tokens").alias("_t_max_tokens"),
        _field_type(v, "temperature").alias("_t_temperature"),
        _field_type(v, "top_p").alias("_t_top_p"),
        F.size(msgs).alias("_n_messages"),
        bad_object.alias("_bad_object"),
        bad_role.alias("_bad_role"),
        bad_content.alias("_bad_content"),
    )
    c = F.col
    error = (
        F.when(c(body).isNull() | (F.length(c(body)) == 0), F.lit("empty body"))
        .when(c("_t").isNull(), F.lit("body is not valid JSON"))
        .when(~c("_t").startswith("OBJECT"), F.lit("body is not a JSON object"))
        .when(c("_t_model").isNull(), F.lit("missing model"))
        .when(c("_t_model") != "STRING", F.lit("model is not a string"))
        .when(c("_t_messages").isNull(), F.lit("missing messages"))
        .when(~c("_t_messages").startswith("ARRAY"), F.lit("messages is not an array"))
        .when(c("_n_messages") == 0, F.lit("messages is empty"))
        .when(c("_bad_object"), F.lit("a message is not an object"))
        .when(c("_bad_role"), F.lit("a message has no string role"))
        .when(c("_bad_content"), F.lit("a message has no string content"))
        .when(~_optional(c("_t_stream"), ("BOOLEAN",)), F.lit("stream is not a boolean"))
        .when(~_optional(c("_t_max_tokens"), ("BIGINT",)), F.lit("max_tokens is not an integer"))
        .when(
            (c("_t_max_tokens") == "BIGINT") & F.try_variant_get(v, "$.max_tokens", "int").isNull(),
            F.lit("max_tokens is out of range"),
        )
        .when(~_optional(c("_t_temperature"), _NUMBER_TYPES, True), F.lit("temperature is not a number"))
        .when(~_optional(c("_t_top_p"), _NUMBER_TYPES, True), F.lit("top_p is not a number"))
    )
    ok = c("error").isNull()

    def when_ok(value: Column) -> Column:
        return F.when(ok, value)

    stream = (
        F.when(c("_t_stream").isNull(), F.lit(True))
        .when(c("_t_stream") == "VOID", F.lit(False))
        .otherwise(F.try_variant_get(v, "$.stream", "boolean"))
    )
    helper = [n for n in typed.columns if n.startswith("_")]
    return (
        typed.withColumn("error", error)
        .withColumn("valid", ok)
        .withColumn("model", when_ok(F.try_variant_get(v, "$.model", "string")))
        .withColumn("messages", when_ok(F.try_variant_get(v, "$.messages", MESSAGE_TYPE)))
        .withColumn("stream", when_ok(stream))
        .withColumn("max_tokens", when_ok(F.try_variant_get(v, "$.max_tokens", "int")))
        .withColumn("temperature", when_ok(F.try_variant_get(v, "$.temperature", "double")))
        .withColumn("top_p", when_ok(F.try_variant_get(v, "$.top_p", "double")))
        .drop(*helper)
    )


def unique_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; redelivered requests repeat the whole row.

    The aggregate behind ``dropDuplicates`` keeps one row per key on the map
    side first, so copies are removed before the shuffle as well.
    """
    return requests.dropDuplicates([key])


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Unique requests with their parsed fields, in the parse schema."""
    return parse_requests(unique_requests(requests)).select(
        "request_id", "valid", "model", "messages", "stream", "max_tokens", "temperature", "top_p", "error"
    )


def quarantine(requests: DataFrame) -> DataFrame:
    """Unique requests that cannot be served, with their raw body and a reason."""
    return (
        parse_requests(unique_requests(requests))
        .filter(~F.col("valid"))
        .select("request_id", "client_id", "received_at", "body", F.col("error").alias("reason"))
    )


def label_messages(messages: Column | str) -> Column:
    """Recognised messages as ``[Role]: content``; other roles (case matters) are dropped."""
    m = F.col(messages) if isinstance(messages, str) else messages
    known = F.filter(m, lambda x: x["role"].isin(*ROLE_LABELS))
    label = F.create_map(*[F.lit(x) for kv in ROLE_LABELS.items() for x in kv])

    return F.transform(known, lambda x: F.concat(label[x["role"]], x["content"]))


def chat_prompt(messages: Column | str) -> Column:
    """The serving prompt of a message history.

    The context is every labelled message but the last labelled one, joined
    by newlines; the final text is the last message's content whatever its
    role.  With an unrecognised final role the last labelled message is lost.
    """
    m = F.col(messages) if isinstance(messages, str) else messages
    labelled = label_messages(m)
    n_context = F.greatest(F.size(labelled) - 1, F.lit(0))
    context = F.array_join(F.slice(labelled, F.lit(1), n_context), "\n")
    last = F.element_at(m, -1)["content"]
    instruction = F.when(context != "", F.concat(context, F.lit("\n\n"), last)).otherwise(last)
    return F.concat(F.lit(PROMPT_HEAD), instruction, F.lit(PROMPT_TAIL))


def resolved_params(df: DataFrame) -> DataFrame:
    """Replace absent, null and zero settings with the serving defaults."""

    def default(name: str, value, kind: str) -> Column:
        c = F.col(name)
        return F.coalesce(F.nullif(c, F.lit(0).cast(kind)), F.lit(value).cast(kind)).alias(name)

    keep = [c for c in df.columns if c not in ("max_tokens", "temperature", "top_p")]
    return df.select(
        *keep,
        default("max_tokens", DEFAULT_MAX_TOKENS, "int"),
        default("temperature", DEFAULT_TEMPERATURE, "double"),
        default("top_p", DEFAULT_TOP_P, "double"),
    )


def served_requests(requests: DataFrame) -> DataFrame:
    """Valid unique requests with prompt and resolved settings, keeping ``received_at``."""
    parsed = parse_requests(unique_requests(requests)).filter(F.col("valid"))
    return resolved_params(
        parsed.select(
            "request_id",
            "received_at",
            "messages",
            chat_prompt("messages").alias("prompt"),
            "stream",
            "max_tokens",
            "temperature",
            "top_p",
        )
    )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Group a table of conversation turns into ordered message arrays.

    Whole repeated rows count once.  A conversation with a null turn, role
    or text, or two different rows for one turn, is dropped.  ``turns`` holds
    the turn of each message.
    """
    rows = turns.dropDuplicates()
    broken = F.col("turn").isNull() | F.col("role").isNull() | F.col("text").isNull()
    grouped = rows.groupBy("conv_id").agg(
        F.max(broken).alias("_broken"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("turn").alias("_turns"),
        F.sort_array(F.collect_list(F.struct("turn", F.col("role"), F.col("text").alias("content")))).alias("_t"),
    )
    return grouped.filter(~F.col("_broken") & (F.col("_rows") == F.col("_turns"))).select(
        "conv_id",
        F.col("_rows").cast("int").alias("n_turns"),
        F.transform("_t", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias(
            "messages"
        ),
        F.col("_t.turn").alias("turns"),
    )


# ---------------------------------------------------------------- model output


def assemble_pieces(pieces: DataFrame, bucket: int = PIECE_BUCKET) -> DataFrame:
    """Each request's text pieces joined in ascending ``seq``.

    Returns ``request_id, content, n_pieces, n_nonempty``.  Pieces are first
    concatenated within groups of at most ``bucket`` consecutive ``seq``
    values, so a request with a huge share of all pieces is spread over many
    tasks; only one string per bucket then meets in the request's group.
    """
    b = F.floor(F.col("seq") / F.lit(bucket)).cast("long")
    partial = pieces.groupBy("request_id", b.alias("_bucket")).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("seq", "piece"))), lambda x: x["piece"]), ""
        ).alias("_text"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("piece") != "").alias("_nonempty"),
    )
    return partial.groupBy("request_id").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_bucket", "_text"))), lambda x: x["_text"]), ""
        ).alias("content"),
        F.sum("_n").alias("n_pieces"),
        F.sum("_nonempty").alias("n_nonempty"),
    )


def numbered_nonempty_pieces(
    pieces: DataFrame, bucket: int = PIECE_BUCKET, requests: DataFrame | None = None
) -> DataFrame:
    """Non-empty pieces numbered 0, 1, ... per request by ascending ``seq``.

    Returns ``request_id, seq, piece, chunk_no``.  Numbering runs inside groups
    of at most ``bucket`` seq values; each group's offset is the count of
    non-empty pieces in earlier groups, from a table with one row per group.

    With ``requests`` (one row per ``request_id``), only their pieces are
    returned, with the other columns of ``requests`` added.  These join the
    group offsets, so that a huge request's pieces never meet in one task.
    """
    keyed = pieces.filter(F.col("piece") != "").withColumn(
        "_bucket", F.floor(F.col("seq") / F.lit(bucket)).cast("long")
    )
    counts = keyed.groupBy("request_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("request_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "request_id", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    added = []
    if requests is not None:
        added = [c for c in requests.columns if c != "request_id"]
        offsets = offsets.join(requests, "request_id")
    within = Window.partitionBy("request_id", "_bucket").orderBy("seq")
    return (
        keyed.join(offsets, ["request_id", "_bucket"])
        .withColumn("chunk_no", (F.col("_offset") + F.row_number().over(within) - 1).cast("int"))
        .select("request_id", "seq", "piece", "chunk_no", *added)
    )


# A token, for metering: a run of characters other than space and line feed.
TOKEN = "[^ \n]+"


def reply_tokens(pieces: DataFrame, bucket: int = PIECE_BUCKET) -> DataFrame:
    """``request_id, completion_tokens``: the tokens of each reply, however it was cut into pieces.

    Tokens are counted in the joined text of at most ``bucket`` consecutive
    pieces; a token that runs on into the next such text is counted once.
    Requests whose pieces are all empty give no row.
    """
    b = F.floor(F.col("seq") / F.lit(bucket)).cast("long")
    texts = (
        pieces.filter(F.col("piece") != "")
        .groupBy("request_id", b.alias("_bucket"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seq", "piece"))), lambda x: x["piece"]), "").alias("_text"))
        .select(
            "request_id",
            "_bucket",
            F.regexp_count("_text", F.lit(TOKEN)).alias("_n"),
            F.col("_text").rlike("^[^ \n]").alias("_opens"),
            F.col("_text").rlike("[^ \n]\\z").alias("_runs_on"),
        )
    )
    before = F.lag("_runs_on", 1, False).over(Window.partitionBy("request_id").orderBy("_bucket"))
    counted = texts.select("request_id", (F.col("_n") - (before & F.col("_opens")).cast("int")).alias("_n"))
    return counted.groupBy("request_id").agg(F.sum("_n").alias("completion_tokens"))


def chat_usage(requests: DataFrame, pieces: DataFrame) -> DataFrame:
    """Requests and tokens of every client in every UTC month.

    Redelivered requests count once.  Rejected requests are counted, but
    neither their prompts nor pieces stored for them are metered.
    """
    parsed = parse_requests(unique_requests(requests))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    prompt = F.when(F.col("valid"), F.regexp_count(chat_prompt("messages"), F.lit(TOKEN)))
    rows = parsed.select("request_id", "client_id", F.trunc(day, "month").alias("month"), "valid", prompt.alias("_prompt"))
    reply = F.when(F.col("valid"), F.col("completion_tokens"))
    return (
        rows.join(reply_tokens(pieces), "request_id", "left")
        .groupBy("client_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(~F.col("valid")).alias("n_rejected"),
            F.coalesce(F.sum("_prompt"), F.lit(0)).alias("prompt_tokens"),
            F.coalesce(F.sum(reply), F.lit(0)).alias("completion_tokens"),
        )
        .withColumn("total_tokens", F.col("prompt_tokens") + F.col("completion_tokens"))
    )


def link_threads(requests: DataFrame, key: list[str], messages: str = "messages", reach: int = 4) -> DataFrame:
    """Find for each request the one whose message history it continues.

    Clients resend the whole history with each new message.  A request's
    parent is the one with the most messages among those whose messages are,
    in role and text, the first ones of this request; of several with the same
    messages, the one with the smallest ``key``.  The result has a row for each request with the key
    columns, ``n_messages``, the parent's key as ``parent_<column>``,
    ``prompt_tokens`` of all texts and ``known_tokens`` of the parent's.

    Each beginning of a history is named by a digest that builds on the one
    before it, so no text is shuffled.  Most parents are a few messages shorter:
    the longest ``reach`` beginnings are looked up first, and only requests without a
    parent among them look up twice as many shorter ones, and so on.  A null role or
    text equals only null; a request without messages has no parent and is nobody's parent.
    """
    part = lambda text: F.coalesce(F.sha2(text.cast("binary"), 256), F.lit("-"))
    none = F.array().cast("array<struct<n:int,digest:binary,tokens:bigint>>")

    def add(done: Column, message: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        name = F.concat(F.coalesce(F.hex(last["digest"]), F.lit("")), part(message["role"]), part(message["content"]))
        tokens = F.coalesce(F.regexp_count(message["content"], F.lit(TOKEN)).cast("long"), F.lit(0))
        return F.array_append(done, F.struct(
            (F.size(done) + 1).alias("n"), F.unhex(F.sha2(name.cast("binary"), 256)).alias("digest"), (F.coalesce(last["tokens"], F.lit(0)) + tokens).alias("tokens")
        ))

    histories = cut_lineage(requests.select(F.struct(*key).alias("_key"), F.aggregate(F.coalesce(messages, F.array()), none, add).alias("_history")))
    whole = histories.select("_key", F.try_element_at("_history", F.lit(-1)).alias("_whole"))
    first = cut_lineage(whole.filter("_whole IS NOT NULL").groupBy("_whole.digest").agg(F.min("_key").alias("_first")))
    size = F.size("_history")
    searching = histories.filter(size > 1).withColumn("_history", F.slice("_history", 1, size - 1))
    parents = None
    while parents is None or not searching.isEmpty():
        nearest = F.slice("_history", F.greatest(size - reach + 1, F.lit(1)), reach)
        begin = searching.select("_key", F.explode(nearest).alias("_begin")).select("_key", "_begin.*")
        found = begin.join(first, "digest").groupBy("_key").agg(F.max(F.struct("n", "_first", "tokens")).alias("_parent"))
        found = cut_lineage(found)
        parents = found if parents is None else parents.union(found)
        rest = searching.filter(size > reach).withColumn("_history", F.slice("_history", 1, size - reach))
        searching, reach = cut_lineage(rest.join(found, "_key", "left_anti")), reach * 2
    return whole.join(parents, "_key", "left").select(
        "_key.*", F.coalesce("_whole.n", F.lit(0)).alias("n_messages"), *[F.col(f"_parent._first.{c}").alias(f"parent_{c}") for c in key],
        F.coalesce("_whole.tokens", F.lit(0)).alias("prompt_tokens"), F.coalesce("_parent.tokens", F.lit(0)).alias("known_tokens"),
    )


def _created(received_at: str = "received_at") -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.floor(F.unix_micros(F.col(received_at)) / F.lit(1_000_000)).cast("long")


def _completion_id(request_id: str = "request_id") -> Column:
    return F.concat(F.lit("chatcmpl-"), F.col(request_id).cast("string"))


def completion_records(served: DataFrame, assembled: DataFrame, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """One ``chat.completion`` row per non-streaming request.

    ``served`` holds ``request_id, received_at, stream``; ``assembled`` the
    output of :func:`assemble_pieces`.  Usage counts are -1, as the endpoint
    reports them.
    """
    reqs = served.filter(~F.col("stream")).select("request_id", "received_at")
    joined = reqs.join(assembled.select("request_id", "content"), "request_id", "left")
    minus_one = F.lit(-1).cast("long")
    return joined.select(
        "request_id",
        _completion_id().alias("id"),
        F.lit("chat.completion").alias("object"),
        _created().alias("created"),
        F.lit(model_name).alias("model"),
        F.lit(0).alias("choice_index"),
        F.lit("assistant").alias("role"),
        F.coalesce(F.col("content"), F.lit("")).alias("content"),
        F.lit("stop").alias("finish_reason"),
        minus_one.alias("prompt_tokens"),
        minus_one.alias("completion_tokens"),
        minus_one.alias("total_tokens"),
    )


def completion_chunks(served: DataFrame, pieces: DataFrame, model_name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """The ``chat.completion.chunk`` rows of each streaming request.

    One chunk per non-empty piece, numbered from 0, then a stop chunk with
    null content; a request without pieces gets only the stop chunk.
    """
    reqs = served.filter(F.col("stream")).select("request_id", "received_at")
    content = numbered_nonempty_pieces(pieces, requests=reqs).select(
        "request_id", "received_at", "chunk_no", F.col("piece").alias("content"), F.lit(None).cast("string").alias("finish_reason")
    )
    totals = pieces.filter(F.col("piece") != "").groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    stops = reqs.join(totals, "request_id", "left").select(
        "request_id",
        "received_at",
        F.coalesce(F.col("_n"), F.lit(0)).alias("chunk_no"),
        F.lit(None).cast("string").alias("content"),
        F.lit("stop").alias("finish_reason"),
    )
    return content.unionByName(stops).select(
        "request_id",
        "chunk_no",
        _completion_id().alias("id"),
        F.lit("chat.completion.chunk").alias("object"),
        _created().alias("created"),
        F.lit(model_name).alias("model"),
        F.lit(0).alias("choice_index"),
        "content",
        "finish_reason",
    )


def record_json(records: DataFrame) -> DataFrame:
    """Add ``value``: each completion record as the endpoint's JSON object."""
    obj = F.struct(
        F.col("id"),
        F.col("object"),
        F.col("created"),
        F.col("model"),
        F.array(
            F.struct(
                F.col("choice_index").alias("index"),
                F.struct(F.col("role"), F.col("content")).alias("message"),
                F.col("finish_reason"),
            )
        ).alias("choices"),
        F.struct("prompt_tokens", "completion_tokens", "total_tokens").alias("usage"),
    )
    return records.withColumn("value", F.to_json(obj))


def chunk_json(chunks: DataFrame) -> DataFrame:
    """Add ``value``: each chunk as JSON; the stop chunk has ``delta: {}`` and the null kept."""
    delta = F.when(F.col("content").isNull(), F.create_map().cast("map<string,string>")).otherwise(
        F.create_map(F.lit("content"), F.col("content"))
    )
    obj = F.struct(
        F.col("id"),
        F.col("object"),
        F.col("created"),
        F.col("model"),
        F.array(
            F.struct(F.col("choice_index").alias("index"), delta.alias("delta"), F.col("finish_reason"))
        ).alias("choices"),
    )
    return chunks.withColumn("value", F.to_json(obj, {"ignoreNullFields": "false"}))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the chat jobs return.

_NL = "chr(10)"


def _role_label_sql(m: str) -> str:
    cases = " ".join(f"WHEN '{role}' THEN '{label}'" for role, label in ROLE_LABELS.items())
    return f"(CASE {m}.role {cases} END || {m}.content)"


def labelled_sql(messages: str) -> str:
    """DuckDB form of :func:`label_messages`."""
    known = ", ".join(f"'{r}'" for r in ROLE_LABELS)
    return f"list_transform(list_filter({messages}, lambda m: m.role IN ({known})), lambda m: {_role_label_sql('m')})"


def chat_prompt_sql(messages: str) -> str:
    """DuckDB form of :func:`chat_prompt`."""
    lab = labelled_sql(messages)
    context = f"(CASE WHEN len({lab}) < 2 THEN '' ELSE array_to_string(list_slice({lab}, 1, len({lab}) - 1), {_NL}) END)"
    last = f"{messages}[len({messages})].content"
    instruction = f"(CASE WHEN {context} <> '' THEN {context} || {_NL} || {_NL} || {last} ELSE {last} END)"
    return f"('### Instruction:' || {_NL} || {instruction} || {_NL} || {_NL} || '### Response:' || {_NL})"


PARSE_CHAT_REQUESTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM chat_requests ORDER BY request_id
), j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM r
), t AS (
  SELECT *,
    json_type(j) AS tj, json_type(j, '$.model') AS tm, json_type(j, '$.messages') AS tms,
    coalesce(json_type(j, '$.stream'), 'NULL') AS ts,
    coalesce(json_type(j, '$.max_tokens'), 'NULL') AS tmax,
    coalesce(json_type(j, '$.temperature'), 'NULL') AS ttemp,
    coalesce(json_type(j, '$.top_p'), 'NULL') AS ttop,
    CASE WHEN json_type(j, '$.messages') = 'ARRAY' THEN json_extract(j, '$.messages[*]') END AS ms
  FROM j
), e AS (
  SELECT *, CASE
    WHEN body IS NULL OR body = '' THEN 'empty body'
    WHEN j IS NULL THEN 'body is not valid JSON'
    WHEN tj <> 'OBJECT' THEN 'body is not a JSON object'
    WHEN tm IS NULL THEN 'missing model'
    WHEN tm <> 'VARCHAR' THEN 'model is not a string'
    WHEN tms IS NULL THEN 'missing messages'
    WHEN tms <> 'ARRAY' THEN 'messages is not an array'
    WHEN len(ms) = 0 THEN 'messages is empty'
    WHEN NOT list_bool_and(list_transform(ms, lambda m: json_type(m) = 'OBJECT')) THEN 'a message is not an object'
    WHEN NOT list_bool_and(list_transform(ms, lambda m: coalesce(json_type(m, '$.role'), '') = 'VARCHAR'))
      THEN 'a message has no string role'
    WHEN NOT list_bool_and(list_transform(ms, lambda m: coalesce(json_type(m, '$.content'), '') = 'VARCHAR'))
      THEN 'a message has no string content'
    WHEN ts NOT IN ('NULL', 'BOOLEAN') THEN 'stream is not a boolean'
    WHEN tmax NOT IN ('NULL', 'UBIGINT', 'BIGINT') THEN 'max_tokens is not an integer'
    WHEN ttemp NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN 'temperature is not a number'
    WHEN ttop NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN 'top_p is not a number'
  END AS error
  FROM t
)
SELECT request_id, client_id, received_at, body, error IS NULL AS valid,
  CASE WHEN error IS NULL THEN json_extract_string(j, '$.model') END AS model,
  CASE WHEN error IS NULL THEN list_transform(ms, lambda m: {'role': json_extract_string(m, '$.role'),
                                                        'content': json_extract_string(m, '$.content')}) END AS messages,
  CASE WHEN error IS NULL THEN
    CASE WHEN json_type(j, '$.stream') IS NULL THEN true
         WHEN ts = 'NULL' THEN false
         ELSE json_extract_string(j, '$.stream')::BOOLEAN END END AS stream,
  CASE WHEN error IS NULL THEN json_extract_string(j, '$.max_tokens')::INTEGER END AS max_tokens,
  CASE WHEN error IS NULL THEN json_extract_string(j, '$.temperature')::DOUBLE END AS temperature,
  CASE WHEN error IS NULL THEN json_extract_string(j, '$.top_p')::DOUBLE END AS top_p,
  error
FROM e
"""

CHAT_REQUEST_QUARANTINE_SQL = f"""
SELECT request_id, client_id, received_at, body, error AS reason
FROM ({PARSE_CHAT_REQUESTS_SQL}) WHERE NOT valid
"""

_VALID_SQL = f"SELECT * FROM ({PARSE_CHAT_REQUESTS_SQL}) WHERE valid"

LABEL_CHAT_MESSAGES_SQL = f"""
SELECT request_id, {labelled_sql('messages')} AS labelled, len({labelled_sql('messages')})::INTEGER AS n_recognised
FROM ({_VALID_SQL})
"""

BUILD_CHAT_PROMPT_SQL = f"SELECT request_id, {chat_prompt_sql('messages')} AS prompt FROM ({_VALID_SQL})"

RESOLVE_GENERATION_PARAMS_SQL = f"""
SELECT request_id, received_at, stream,
  coalesce(nullif(max_tokens, 0), {DEFAULT_MAX_TOKENS})::INTEGER AS max_tokens,
  coalesce(nullif(temperature, 0), {DEFAULT_TEMPERATURE})::DOUBLE AS temperature,
  coalesce(nullif(top_p, 0), {DEFAULT_TOP_P})::DOUBLE AS top_p,
  {chat_prompt_sql('messages')} AS prompt
FROM ({_VALID_SQL})
"""

ASSEMBLE_COMPLETIONS_SQL = """
SELECT request_id, string_agg(piece, '' ORDER BY seq) AS content, count(*) AS n_pieces,
  count(*) FILTER (WHERE piece <> '') AS n_nonempty
FROM generation_pieces GROUP BY request_id
"""


def chat_completion_records_sql(model_name: str = DEFAULT_MODEL_NAME) -> str:
    return f"""
SELECT r.request_id, 'chatcmpl-' || r.request_id AS id, 'chat.completion' AS object,
  floor(epoch_us(r.received_at) / 1000000)::BIGINT AS created, '{model_name}' AS model,
  0 AS choice_index, 'assistant' AS role, coalesce(a.content, '') AS content, 'stop' AS finish_reason,
  -1::BIGINT AS prompt_tokens, -1::BIGINT AS completion_tokens, -1::BIGINT AS total_tokens
FROM ({RESOLVE_GENERATION_PARAMS_SQL}) r LEFT JOIN ({ASSEMBLE_COMPLETIONS_SQL}) a USING (request_id)
WHERE NOT r.stream
"""


def completion_chunks_sql(model_name: str = DEFAULT_MODEL_NAME) -> str:
    return f"""
WITH s AS (SELECT request_id, received_at FROM ({RESOLVE_GENERATION_PARAMS_SQL}) WHERE stream),
p AS (
  SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY seq) - 1)::INTEGER AS chunk_no,
    piece AS content, NULL::VARCHAR AS finish_reason
  FROM generation_pieces WHERE piece <> ''
),
c AS (
  SELECT s.request_id, s.received_at, p.chunk_no, p.content, p.finish_reason FROM s JOIN p USING (request_id)
  UNION ALL
  SELECT s.request_id, s.received_at,
    (SELECT count(*) FROM p WHERE p.request_id = s.request_id)::INTEGER, NULL::VARCHAR, 'stop'
  FROM s
)
SELECT request_id, chunk_no, 'chatcmpl-' || request_id AS id, 'chat.completion.chunk' AS object,
  floor(epoch_us(received_at) / 1000000)::BIGINT AS created, '{model_name}' AS model, 0 AS choice_index,
  content, finish_reason
FROM c
"""


COMPLETE_CHAT_REQUESTS_SQL = f"""
SELECT r.request_id, r.stream, r.max_tokens, r.temperature, r.top_p, r.prompt,
  coalesce(a.content, '') AS content,
  (CASE WHEN r.stream THEN coalesce(a.n_nonempty, 0) + 1 ELSE 1 END)::INTEGER AS n_objects
FROM ({RESOLVE_GENERATION_PARAMS_SQL}) r LEFT JOIN ({ASSEMBLE_COMPLETIONS_SQL}) a USING (request_id)
"""

BUILD_PROMPTS_FROM_TURNS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM conversations),
g AS (
  SELECT conv_id, bool_or(turn IS NULL OR role IS NULL OR text IS NULL) AS broken, count(*) AS n,
    count(DISTINCT turn) AS nt, list({{'role': role, 'content': text}} ORDER BY turn) AS messages
  FROM d GROUP BY conv_id
)
SELECT conv_id, n::INTEGER AS n_turns, {chat_prompt_sql('messages')} AS prompt
FROM g WHERE NOT broken AND n = nt
"""

STREAM_CHAT_PROMPTS_SQL = f"""
SELECT request_id, prompt, stream, max_tokens, temperature, top_p FROM ({RESOLVE_GENERATION_PARAMS_SQL})
"""


def completion_objects_sql(model_name: str = DEFAULT_MODEL_NAME) -> str:
    """Records (chunk 0) and chunks in one shape, as the streaming endpoint returns them."""
    return f"""
SELECT request_id, 0 AS chunk_no, id, object, created, content, finish_reason
FROM ({chat_completion_records_sql(model_name)})
UNION ALL
SELECT request_id, chunk_no, id, object, created, content, finish_reason FROM ({completion_chunks_sql(model_name)})
"""


STREAM_CHAT_COMPLETIONS_SQL = completion_objects_sql()


def quarantine_reasons(quarantined: DataFrame) -> DataFrame:
    """Quarantined requests per reason, with the number of distinct clients sending them."""
    return quarantined.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("client_id").alias("n_clients")
    )


QUARANTINE_REASONS_SQL = f"""
SELECT reason, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients
FROM ({CHAT_REQUEST_QUARANTINE_SQL}) GROUP BY reason
"""

CHAT_USAGE_SQL = f"""
    WITH r AS (SELECT DISTINCT ON (request_id) request_id, client_id, received_at FROM chat_requests),
    p AS (SELECT request_id, len(regexp_extract_all(prompt, '[^ \n]+')) AS n FROM ({BUILD_CHAT_PROMPT_SQL})),
    c AS (SELECT request_id, len(regexp_extract_all(content, '[^ \n]+')) AS n FROM ({ASSEMBLE_COMPLETIONS_SQL}))
    SELECT client_id, date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS month,
           count(*) AS n_requests, count(*) FILTER (WHERE p.request_id IS NULL) AS n_rejected,
           coalesce(sum(p.n), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(c.n) FILTER (WHERE p.request_id IS NOT NULL), 0)::BIGINT AS completion_tokens,
           (coalesce(sum(p.n), 0) + coalesce(sum(c.n) FILTER (WHERE p.request_id IS NOT NULL), 0))::BIGINT AS total_tokens
    FROM r LEFT JOIN p USING (request_id) LEFT JOIN c USING (request_id)
    GROUP BY ALL
"""
