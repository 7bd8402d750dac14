from quanta.llm.preferences import conversations, format_preferences


def plain(chosen, rejected):
    chosen, rejected = chosen or [], rejected or []
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1

    def render(turns):
        out, spans = "", []
        for role, text in turns:
            out += f"<|{role or 'unknown'}|>\n"
            start = len(out)
            out += f"{text or ''}<|end|>\n"
            if role == "assistant":
                spans.append((start, len(out)))
        return out, spans

    return (n, render(chosen[:n])[0], *render(chosen[n:]), *render(rejected[n:]))


def test_shared_turns_become_the_prompt(spark):
    # made-up turns for the test
    ask, answer, more = ("user", "Hé?"), ("assistant", "Yes."), ("user", "Why?")
    rows = [
        (1, [ask, answer, more, ("assistant", "So.")], [ask, answer, more, ("assistant", "")]),
        (2, [ask, answer], [ask]), (3, [ask], [ask, answer]), (4, [ask, answer], [ask, answer]),
        (5, [answer], [ask]), (6, None, [ask]), (7, [], []), (8, [(None, None), ask], [(None, None), (None, "x")]),
        (1, [ask], [answer]), (None, [ask, answer], [ask, more]),
    ]
    turns = "array<struct<role: string, text: string>>"
    pairs = spark.createDataFrame([(*r, "x") for r in rows], f"conv_id long, chosen {turns}, rejected {turns}, prompt string")
    got = [(r["conv_id"], r["n_prompt_turns"], r["prompt"], r["chosen"], [tuple(s) for s in r["chosen_mask"]], r["rejected"],
            [tuple(s) for s in r["rejected_mask"]]) for r in format_preferences(pairs).collect()]
    assert sorted(got, key=str) == sorted([(i, *plain(a, b)) for i, a, b in rows], key=str)


def test_conversations_are_in_turn_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)]
    got = conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {
        1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}
